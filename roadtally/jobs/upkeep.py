"""Batch maintenance commands for backfills, corrections, repairs, compaction, deletion, resends and migration."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from roadtally.config import BrokerConfig
from roadtally.jobs.launch import ArgumentParser, secret
from roadtally.plans.counts.recount import count_echoed
from roadtally.plans.custody.erasure import daily_counts_table, erase, refresh_counts
from roadtally.plans.custody.expiry import RETENTION_HOURS, expire
from roadtally.plans.custody.migration import Migration
from roadtally.plans.custody.store import message_table, store_messages
from roadtally.plans.readers.restarts import current_positions
from roadtally.plans.sends.resend import Resender
from roadtally.plans.upkeep.corrections import event_day_table, merge_arrivals
from roadtally.plans.upkeep.intervals import backfill, compact, period_counts_table
from roadtally.plans.upkeep.repairs import RepairableCounts
from roadtally.session import build_session
from roadtally.sinks.tables import DailyTable
from roadtally.sinks.topics import FolderTopic, KafkaTopic
from roadtally.sources.kafka import starting_offsets
from roadtally.sources.tables import MESSAGE_SCHEMA, OFFSET_COMMITS, SEND_ACKS
from roadtally.sources.text import read_lines

Step = Callable[[SparkSession, argparse.Namespace], None]


def _read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def _read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSET_COMMITS.schema).parquet(path)


def _report_stale_files(table: DailyTable) -> None:
    """Print superseded directories for manual cleanup, since a run never deletes another run's files."""
    for folder in table.superseded_folders():
        print(f"superseded, to be removed: {folder}")


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill per-batch counts from stored messages, overwriting the affected days."""
    backfill(
        _read_messages(spark, args.messages),
        period_counts_table(spark, args.table),
        args.days,
    )


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up all but the latest day of a backfilled table to hourly totals."""
    print(f"days compacted: {len(compact(period_counts_table(spark, args.table)))}")


def run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge messages received by the end of a completed day into the daily event-time counts."""
    through_day = (args.through - date(1970, 1, 1)).days
    merge_arrivals(
        _read_messages(spark, args.messages),
        event_day_table(spark, args.table),
        through_day,
    )


def run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined lines that use the wrong delimiter and add them to the counts."""
    counts = RepairableCounts(spark, args.folder)
    if args.load:
        counts.load(_read_messages(spark, args.load))
    counts.repair()


def run_recount(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild per-name counts from the echo job's text files."""
    counts = count_echoed(read_lines(spark, args.lines), f"{args.folder}/set_aside")
    counts.write.parquet(f"{args.folder}/counts")


def run_resend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry failed sends that were never acknowledged, writing to the folder if no broker is given."""
    sink = (
        KafkaTopic(BrokerConfig(*args.broker))
        if args.broker
        else FolderTopic(spark, f"{args.folder}/topics")
    )
    resent_df = Resender(spark, args.folder, sink).run(
        spark.read.schema(SEND_ACKS.schema).parquet(args.acks)
    )
    print(f"messages resent: {resent_df.count()}")


def run_positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a consumer group's latest committed offsets as a --start value, so a job can resume from them."""
    commits = _read_commits(spark, args.commits)
    print(
        starting_offsets(
            current_positions(commits.filter(col("group_id") == args.group))
        )
    )


def run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load messages into a table that supports expire and erase, and refresh the daily counts."""
    table = message_table(spark, args.folder)
    store_messages(_read_messages(spark, args.messages), table)
    refresh_counts(table, daily_counts_table(spark, args.folder))


def run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete messages past retention that every consumer group has read, and refresh the daily counts."""
    table = message_table(spark, args.folder)
    expire(table, _read_commits(spark, args.commits), args.hours).orderBy(
        desc("held")
    ).show(truncate=False)
    refresh_counts(table, daily_counts_table(spark, args.folder))
    _report_stale_files(table)


def run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete stored messages from withdrawn senders and correct the daily counts."""
    table = message_table(spark, args.folder)
    erase(table, daily_counts_table(spark, args.folder))
    _report_stale_files(table)


def run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy stored topics with offsets reassigned for a new broker, and translate consumer group offsets."""
    positions = Migration(spark, args.folder).run(
        _read_messages(spark, args.messages), _read_commits(spark, args.commits)
    )
    print(f"positions translated: {positions.count()}")


def build_maintenance_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadtally-upkeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="step")

    def add_subcommand(
        name: str, handler: Step, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_subcommand("backfill", run_backfill, "messages", "table").add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        default=(),
        help="only these days, as yyyy-MM-dd",
    )
    add_subcommand("compact", run_compact, "table")
    add_subcommand("correct", run_correct, "messages", "table").add_argument(
        "through",
        type=date.fromisoformat,
        help="the last day of arrivals, as yyyy-MM-dd",
    )
    add_subcommand("repair", run_repair, "folder").add_argument(
        "--load",
        metavar="MESSAGES",
        help="first add these new messages to the counts and the quarantine",
    )
    add_subcommand("recount", run_recount, "lines", "folder")
    add_subcommand("resend", run_resend, "acks", "folder").add_argument(
        "--broker",
        nargs=3,
        type=secret,
        metavar=("BROKERS", "USERNAME", "PASSWORD"),
        help="where to send",
    )
    add_subcommand("positions", run_positions, "commits", "group")
    add_subcommand("store", run_store, "messages", "folder")
    add_subcommand("expire", run_expire, "folder", "commits").add_argument(
        "--hours",
        type=int,
        default=RETENTION_HOURS,
        help="how long every message is kept (default: %(default)s)",
    )
    add_subcommand("erase", run_erase, "folder")
    add_subcommand("migrate", run_migrate, "messages", "commits", "folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_maintenance_parser()
    args = parser.parse_args(argv)
    args.run(build_session(parser.prog), args)


if __name__ == "__main__":
    main()
