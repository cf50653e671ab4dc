"""Source table definitions. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Keys identifying a topic partition and a message within it. Rows with the same position key are exact duplicates.
PARTITION_KEY = ["topic", "partition_id"]
POSITION_KEY = [*PARTITION_KEY, "msg_offset"]

MESSAGE_COLUMNS = [*POSITION_KEY, "msg_ts", "ts_type", "msg_key", "msg_value"]
MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_ts timestamp, ts_type int, "
    "msg_key binary, msg_value binary"
)


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


CAR_MESSAGES = Table("car_messages", MESSAGE_SCHEMA)
COUNT_MESSAGES = Table("count_messages", MESSAGE_SCHEMA)
SEND_ACKS = Table(
    "send_acks",
    "send_id bigint, topic string, message_body string, started_at timestamp, completed_at timestamp, "
    "partition_id bigint, msg_offset bigint, error_text string",
)
OFFSET_COMMITS = Table(
    "offset_commits",
    "commit_id bigint, group_id string, topic string, partition_id bigint, next_offset bigint, "
    "committed_at timestamp",
)
JOB_RUNS = Table(
    "job_runs",
    "run_id bigint, job_kind string, group_id string, read_topics string, write_topic string, "
    "interval_sec int, started_at timestamp, stopped_at timestamp, stop_kind string",
)
CAR_MAKES = Table("car_makes", "make_id bigint, make_name string, maker string")

TABLES = (CAR_MESSAGES, COUNT_MESSAGES, SEND_ACKS, OFFSET_COMMITS, JOB_RUNS, CAR_MAKES)
