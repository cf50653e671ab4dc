"""Maintain one or more streaming tables from Kafka topics, each in a subdirectory named after the table."""

from collections.abc import Sequence

from roadtally.jobs.launch import JobLauncher, build_job_parser
from roadtally.streaming.archive import Archiver
from roadtally.streaming.echo import SampledEcho
from roadtally.streaming.popularity import DecayedScores, FrequentNames
from roadtally.streaming.senders import SenderActivity
from roadtally.streaming.silences import InactivityMonitor
from roadtally.streaming.upserts import (
    ExactlyOnceTotals,
    LatestCounts,
    LatestValues,
    RunningTotals,
)
from roadtally.streaming.validation import LineValidator, RecordReader
from roadtally.streaming.windows import EventTimeCounts, SlidingCounts, SurgeMonitor

# Each sink takes a message stream and a directory. The last two consume the counting job's output topics.
SINKS = {
    "archive": Archiver,
    "quarantine": LineValidator,
    "echo-sample": SampledEcho,
    "running-totals": RunningTotals,
    "exactly-once-totals": ExactlyOnceTotals,
    "latest-values": LatestValues,
    "event-time-counts": EventTimeCounts,
    "sliding-counts": SlidingCounts,
    "surges": SurgeMonitor,
    "sessions": SenderActivity,
    "silences": InactivityMonitor,
    "fading-scores": DecayedScores,
    "frequent-names": FrequentNames,
    "count-records": RecordReader,
    "latest-counts": LatestCounts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("roadtally-keep", __doc__)
    parser.add_argument(
        "tables",
        nargs="+",
        choices=SINKS,
        metavar="table",
        help=f"any of: {', '.join(SINKS)}",
    )
    launcher = JobLauncher(parser, argv)
    tables = dict.fromkeys(launcher.args.tables)
    if launcher.config.group_id and len(tables) > 1:
        parser.error(
            "jobs that share a reader group disturb each other; keep one table per --group-id"
        )
    launcher.run(
        *(
            SINKS[table](launcher.messages(), f"{launcher.folder}/{table}").job
            for table in tables
        )
    )


if __name__ == "__main__":
    main()
