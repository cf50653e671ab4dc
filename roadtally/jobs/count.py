"""Count names from Kafka topics per micro-batch, print the top counts and publish the counts as JSON."""

from collections.abc import Sequence

from roadtally.jobs.launch import JobLauncher, build_job_parser
from roadtally.operators.records import MessageKey
from roadtally.streaming.counting import NameCounter
from roadtally.streaming.launches import COUNTING_JOB


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(COUNTING_JOB, __doc__)
    parser.add_argument(
        "write_topic",
        nargs="?",
        help="the topic for the counts; without one they are only printed",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a line without a name; don't set it aside",
    )
    parser.add_argument(
        "--key",
        choices=[key.value for key in MessageKey],
        default=MessageKey.SEND_TIME.value,
        help="what the published messages are keyed by (default: %(default)s)",
    )
    launcher = JobLauncher(parser, argv)
    counter = NameCounter(
        launcher.messages(),
        launcher.folder,
        launcher.output_topic(),
        strict=launcher.args.strict,
        key=MessageKey(launcher.args.key),
    )
    launcher.run(counter.job)


if __name__ == "__main__":
    main()
