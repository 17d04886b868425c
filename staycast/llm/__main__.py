"""Run a text query against a folder of tables. See ``python -m staycast.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staycast.llm import queries
from staycast.session import build_session
from staycast.sources.folders import Folder
from staycast.sources.tables import VersionedTable


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query result as a new version of the output table and show the first rows."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if "sf_dir" in inspect.signature(query).parameters
    }
    query_help = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "staycast.llm",
        description="Prepare a text corpus on Spark.",
        epilog="\n".join(query_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of those listed below",
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, on so many cores"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(local_cores=args.cores)
    result_df = queries_by_name[args.query](spark, args.data)
    VersionedTable(Folder(spark, args.output)).write(result_df).show(truncate=40)


if __name__ == "__main__":
    main()
