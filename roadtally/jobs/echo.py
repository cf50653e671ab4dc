"""Write messages from Kafka topics to text files, one line per message with a fixed prefix."""

from collections.abc import Sequence

from roadtally.jobs.launch import JobLauncher, build_job_parser
from roadtally.streaming.echo import Echo, console_echo


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("roadtally-echo", __doc__)
    parser.add_argument(
        "--console",
        action="store_true",
        help="write no files; show each batch's first lines",
    )
    launcher = JobLauncher(parser, argv)
    if launcher.args.console:
        launcher.run(console_echo(launcher.messages(), f"{launcher.folder}/console"))
    else:
        launcher.run(Echo(launcher.messages(), launcher.folder).job)


if __name__ == "__main__":
    main()
