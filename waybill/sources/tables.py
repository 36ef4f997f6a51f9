"""Read Parquet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
