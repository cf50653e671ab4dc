"""Forward the text of every non-empty Kafka message to another topic and log the sends."""

from collections.abc import Sequence

from roadtally.jobs.launch import JobLauncher, build_job_parser
from roadtally.streaming.sending import Forwarder


def topic_name(argument: str) -> str:
    if not argument.strip():
        raise ValueError("a topic's name can't be blank")
    return argument


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("roadtally-forward", __doc__)
    parser.add_argument("write_topic", type=topic_name, help="the topic to send to")
    parser.add_argument(
        "--unkeyed",
        action="store_true",
        help="send without a key, not with the time of sending",
    )
    launcher = JobLauncher(parser, argv)
    launcher.run(
        Forwarder(
            launcher.messages(),
            launcher.folder,
            launcher.output_topic(),
            keyed=not launcher.args.unkeyed,
        ).job
    )


if __name__ == "__main__":
    main()
