"""Run one corpus query on a data folder, and write its result as Parquet."""

import argparse

from fleetroll.llm import queries
from fleetroll.session import build_session

QUERIES = (
    queries.license_scan,
    queries.language_id,
    queries.toxicity,
    queries.url_filter,
    queries.exact_dedup,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.source_mix,
    queries.tree_sharding,
)


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m fleetroll.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="a folder that holds each table as NAME.parquet"
    )
    parser.add_argument("target", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
