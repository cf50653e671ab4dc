"""Shared argument parsing, source setup and lifecycle management for the streaming entry points."""

import argparse
import logging
import os
import signal
import sys
import threading
from collections.abc import Sequence
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtally.config import (
    BATCH_SECONDS,
    MAX_RATE_PER_PARTITION,
    BrokerConfig,
    JobConfig,
    parse_topics,
)
from roadtally.session import build_session
from roadtally.sinks.topics import FolderTopic, KafkaTopic, Topic
from roadtally.sources.folder import FOLDER_PREFIX
from roadtally.sources.replay import stream_files
from roadtally.sources.tables import MESSAGE_SCHEMA
from roadtally.streaming.job import StreamJob, run_live
from roadtally.streaming.launches import (
    open_topic_stream,
    checkpoint_folder,
    topic_folder,
)
from roadtally.streaming.progress import logging_progress

ENV_PREFIX = "env:"

log = logging.getLogger(__name__)


class ArgumentParser(argparse.ArgumentParser):
    """Argument parser that prints usage and exits with status 1 on invalid arguments."""

    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def build_job_parser(program: str, description: str) -> ArgumentParser:
    parser = ArgumentParser(prog=program, description=description)
    add = parser.add_argument
    add(
        "brokers",
        help=f"comma list of host:port, or {FOLDER_PREFIX}PATH for topics that are delivered as files",
    )
    add("topics", type=parse_topics, help="comma list of the topics to read")
    add("username")
    add(
        "password",
        type=secret,
        help=f"the password, or better {ENV_PREFIX}NAME to read it from that variable",
    )
    add(
        "--folder",
        help="where progress and tables are kept (required unless spark.checkpoint.dir is set)",
    )
    add(
        "--interval",
        type=int,
        default=BATCH_SECONDS,
        help="seconds per batch (default: %(default)s)",
    )
    add(
        "--max-rate",
        type=int,
        default=MAX_RATE_PER_PARTITION,
        help="per second and partition (default: %(default)s)",
    )
    add(
        "--partitions",
        type=int,
        help="how many partitions the topics have in all (default: ask the broker)",
    )
    add(
        "--group-id",
        help="the reader group, if the broker's access rules call for a certain one",
    )
    add(
        "--start",
        default="latest",
        help="where a first launch begins: latest (default), earliest or JSON offsets",
    )
    add(
        "--skip-expired",
        action="store_true",
        help="carry on if the broker has dropped unread messages; don't fail",
    )
    add(
        "--replay",
        metavar="PATH",
        help="read stored messages instead of the broker, publish to the folder, and exit",
    )
    add(
        "--files-per-batch",
        type=int,
        default=64,
        help="the intake limit of a replay (default: %(default)s)",
    )
    parser.set_defaults(write_topic=None)
    return parser


def secret(argument: str) -> str:
    """Resolve ``env:NAME`` from the environment, or return the argument unchanged.

    Unlike command-line arguments, environment variables are not visible to other users.
    """
    if not argument.startswith(ENV_PREFIX):
        return argument
    env_var = argument.removeprefix(ENV_PREFIX)
    if env_var not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable {env_var} is not set"
        )
    return os.environ[env_var]


class JobLauncher:
    """Configure and run a job from the command line. Arguments are validated before Spark starts."""

    def __init__(self, parser: ArgumentParser, argv: Sequence[str] | None):
        self.args = args = parser.parse_args(argv)
        try:
            self.config = JobConfig(
                broker=BrokerConfig(args.brokers, args.username, args.password),
                topics=args.topics,
                write_topic=args.write_topic,
                interval_sec=args.interval,
                max_rate=args.max_rate,
                partitions=args.partitions,
                group_id=args.group_id,
                starting_offsets=args.start,
                skip_expired=args.skip_expired,
            )
        except ValueError as exc:
            parser.error(str(exc))
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("roadtally").setLevel(logging.INFO)
        self.spark = build_session(parser.prog)
        # A replay's checkpoint is keyed by its input path rather than the broker argument.
        source = replace(self.config.broker, servers=args.replay or args.brokers)
        try:
            self.folder = args.folder or checkpoint_folder(
                self.spark, parser.prog, replace(self.config, broker=source)
            )
        except ValueError as exc:
            parser.error(f"{exc}; set it or give --folder")

    def messages(self) -> DataFrame:
        if self.args.replay is None:
            messages, max_batch_size = open_topic_stream(
                self.spark, self.config, self.folder
            )
            log.info("a batch takes at most %d messages", max_batch_size)
            return messages
        replay_df = stream_files(
            self.spark, self.args.replay, MESSAGE_SCHEMA, self.args.files_per_batch
        )
        return replay_df.filter(col("topic").isin(*self.config.topics))

    def output_topic(self) -> Topic | None:
        name = self.config.output_topic
        if name is None:
            return None
        if self.args.replay is None and not topic_folder(self.spark, self.config):
            return KafkaTopic(self.config.broker, name)
        return FolderTopic(self.spark, f"{self.folder}/published", name)

    def run(self, *jobs: StreamJob) -> None:
        """Run a replay to completion, or run live jobs until one fails or SIGINT or SIGTERM is received."""
        log.info(
            "reading %s; progress and tables are in %s",
            ", ".join(self.config.topics),
            self.folder,
        )
        if self.args.replay is not None:
            for job in jobs:
                job.drain()
            return
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        with logging_progress(self.spark, self.config.interval_sec):
            run_live(jobs, self.config.interval_sec, until=stop_event.is_set)
