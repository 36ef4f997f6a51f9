"""Upserts of corrected extracts into a stored table of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waybill.plans.layers import DEFAULT_SETTINGS, with_standard_quantity
from waybill.schema import DATE_KEY, LINE_COLUMNS
from waybill.settings import Settings
from waybill.sinks.partitioned import PartitionedTable
from waybill.workspace import materialize

COUNTRY_DAY_KEY = ("pais", DATE_KEY)
INITIAL_REVISION = 0


def prepare_revised_lines(
    lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cleaned lines with their standard quantity and `revision` (0 if the column is absent)."""
    revision = (
        col("revision") if "revision" in lines_df.columns else lit(INITIAL_REVISION)
    )
    return with_standard_quantity(lines_df, settings).select(
        *LINE_COLUMNS, "cantidad_estandar", revision.alias("revision")
    )


def get_latest_revisions(updates_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the highest `revision` per key, materialized so the join planner knows its size."""
    return materialize(
        updates_df.groupBy(*key_cols).agg(F.max("revision").alias("revision")),
        "revisions",
    )


def upsert_transports(table: PartitionedTable, updates_df: DataFrame) -> set[str]:
    """Replace all stored lines of each transport in `updates_df` with its highest incoming revision.

    New transports are inserted, and updates with a null transport are ignored. Only partitions
    that lose or gain a line are rewritten, and these are returned. The upsert is idempotent.
    """
    table.recover()
    updates_df = updates_df.filter(col("transporte").isNotNull())
    latest_df = get_latest_revisions(updates_df, ["transporte"])
    incoming_df = updates_df.join(latest_df, latest_df.columns, "left_semi")
    transport_partitions_df = (
        table.read().select("transporte", *table.partition_by).distinct()
    )
    replaced_df = transport_partitions_df.join(latest_df, "transporte", "left_semi")
    affected_partitions = table.partitions_of(
        replaced_df.unionByName(incoming_df.select(*replaced_df.columns))
    )
    unchanged_df = table.read(affected_partitions).join(
        latest_df, "transporte", "left_anti"
    )
    table.rewrite(unchanged_df.unionByName(incoming_df), affected_partitions)
    return affected_partitions
