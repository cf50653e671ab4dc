"""Configuration for the counting and echo jobs."""

import hashlib
from dataclasses import dataclass, field

# Default micro-batch interval and rate limit (messages per second per partition).
BATCH_SECONDS = 30
MAX_RATE_PER_PARTITION = 100


@dataclass(frozen=True)
class BrokerConfig:
    """Kafka bootstrap servers and credentials. The password is excluded from ``repr``."""

    servers: str
    username: str
    password: str = field(repr=False)


@dataclass(frozen=True)
class JobConfig:
    """Configuration for one job run, validated on construction so invalid settings fail fast."""

    broker: BrokerConfig
    topics: tuple[str, ...]
    write_topic: str | None = None
    interval_sec: int = BATCH_SECONDS
    max_rate: int = MAX_RATE_PER_PARTITION
    partitions: int | None = None
    group_id: str | None = None
    starting_offsets: str = "latest"
    skip_expired: bool = False

    def __post_init__(self) -> None:
        if not self.topics:
            raise ValueError("at least one input topic is needed")
        for setting in ("interval_sec", "max_rate", "partitions"):
            value = getattr(self, setting)
            if value is not None and value <= 0:
                raise ValueError(f"{setting} must be positive, not {value}")

    @property
    def output_topic(self) -> str | None:
        """The topic to publish to, or None if unset or blank."""
        return (self.write_topic or "").strip() or None

    @property
    def max_messages_per_batch(self) -> int | None:
        """The batch size limit across all partitions, or None if the partition count is unknown."""
        return self.partitions and self.max_rate * self.interval_sec * self.partitions

    @property
    def identity(self) -> str:
        """A stable hash of the source and sink settings, so matching runs resume from the same checkpoint."""
        job_key = (
            self.broker.servers,
            sorted(self.topics),
            self.output_topic,
            self.group_id,
        )
        return hashlib.sha256(repr(job_key).encode()).hexdigest()[:12]


def parse_topics(typed: str) -> tuple[str, ...]:
    """Parse a comma-separated topic list, trimming spaces and dropping empty entries and duplicates."""
    entries = (entry.strip(" ") for entry in typed.split(","))
    return tuple(dict.fromkeys(entry for entry in entries if entry))
