"""``python -m cofollow.llm NAME --corpus FOLDER --output FOLDER`` applies one operator to a whole corpus."""

import argparse

from cofollow.llm.queries import QUERIES
from cofollow.scaling.scratch import scratch_space
from cofollow.session import build_session


def main() -> None:
    """Run the selected query, write its result as Parquet, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="cofollow.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "--corpus", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args()
    spark = build_session(f"cofollow {args.name}")
    with scratch_space(spark):
        QUERIES[args.name](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
