"""Run one training-data query over a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from waybill.llm import queries
from waybill.workspace import scratch


def get_available_queries() -> dict[str, Callable]:
    """Return the public query functions that take `(spark, data_dir)`, keyed by name."""
    return {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="waybill.llm", description=__doc__)
    parser.add_argument("name", choices=get_available_queries())
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"waybill {args.name}").getOrCreate()
    with scratch(spark):
        result = get_available_queries()[args.name](spark, args.data_dir)
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
