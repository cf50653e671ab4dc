"""Run one query over the stored tables, and save or show its result."""

import argparse
from collections.abc import Sequence

from roadtally.catalog import QUERIES
from roadtally.jobs.launch import ArgumentParser
from roadtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name:26}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        prog="roadtally-query",
        description=__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    result = QUERIES[args.query](
        build_session(f"roadtally-{args.query}"), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
