"""Read a folder of CSV files into the two input tables of `waybill.landing`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from waybill.operators.ordered import add_running_sum
from waybill.workspace import materialize


def read_landing_area(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return `(files, lines)`: each file at `path` with its header, and the numbered data lines.

    The file ID is a hash of the file's path, and the arrival time is its modification time. Large
    files are read in splits, and per-split line counts determine each split's starting line
    number. Spark skips zero-byte files.
    """
    text_df = spark.read.text(path).select(
        xxhash64("_metadata.file_path").alias("archivo_id"),
        col("_metadata.file_name").alias("nombre"),
        col("_metadata.file_modification_time").alias("recibido_en"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("texto"),
    )
    numbered_df = add_running_sum(
        text_df, ["archivo_id"], ["read_order"], lit(1), slice_by=col("split")
    )
    numbered_df = numbered_df.withColumn("num_linea", col("sum_before") + 1)
    lines_df = materialize(
        numbered_df.select("archivo_id", "nombre", "recibido_en", "num_linea", "texto"),
        "landing-area",
    )
    is_header = col("num_linea") == 1
    files_df = (
        lines_df.filter(is_header)
        .drop("num_linea")
        .withColumnRenamed("texto", "cabecera")
    )
    return files_df, lines_df.filter(~is_header).select(
        "archivo_id", "num_linea", "texto"
    )
