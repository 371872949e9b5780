"""Run one corpus query: ``python -m adtally.llm <query> <data_dir> <output_dir>``."""

import argparse
from collections.abc import Sequence

from adtally.llm.queries import QUERIES
from adtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's full result as Parquet to a new folder."""
    parser = argparse.ArgumentParser(
        prog="python -m adtally.llm", description=main.__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="holds documents, pages or embeddings as <name>.parquet"
    )
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
