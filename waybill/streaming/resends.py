"""Apply corrected extracts from a stream, keeping the latest revision of each country-day.

A revision may span several batches, and revisions may arrive out of order. Each stored row
therefore records its revision and its batch ID, which is null for the initial extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from waybill.maintenance.corrections import COUNTRY_DAY_KEY, prepare_revised_lines
from waybill.plans.layers import DEFAULT_SETTINGS, get_accepted_lines
from waybill.schema import DATE_KEY
from waybill.settings import Settings
from waybill.sinks.partitioned import PartitionedTable
from waybill.streaming.runtime import StreamingJob, cached, start

BATCH_ID_COLUMN = "batch_id"


def write_initial_extract(
    raw_df: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> PartitionedTable:
    """Write the accepted lines as revision 0, partitioned by date and country for later resends."""
    initial_df = _with_batch_id(
        prepare_revised_lines(get_accepted_lines(raw_df, settings), settings), None
    )
    table = PartitionedTable(
        raw_df.sparkSession, path, initial_df.schema, partition_by=(DATE_KEY, "pais")
    )
    table.write(initial_df, "ignore")
    return table


def start_resend_stream(
    raw_df: DataFrame,
    table: PartitionedTable,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Apply a stream of raw resent lines to the table. The lines must have a `revision` column."""
    lines_df = prepare_revised_lines(get_accepted_lines(raw_df, settings), settings)
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_resends(table, batch_df, batch_id)
    )
    return start(writer, table, trigger_interval)


def apply_resends(table: PartitionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Rewrite the country-day partitions for which the batch has lines of the latest revision.

    Rows for other countries are neither read nor written. Rows from a previous attempt at the same
    batch are replaced, so retries are idempotent.
    """
    table.recover()
    key_columns = list(COUNTRY_DAY_KEY)
    revision = col("revision")
    is_prior_resend = col(BATCH_ID_COLUMN) != batch_id
    with cached(_with_batch_id(batch_df, batch_id)) as incoming_df:
        existing_df = table.read(table.partitions_of(incoming_df)).filter(
            is_prior_resend
        )
        revisions_df = (
            existing_df.unionByName(incoming_df)
            .groupBy(*key_columns)
            .agg(
                F.max(when(is_prior_resend, revision)).alias("held"),
                F.max(when(~is_prior_resend, revision)).alias("revision"),
            )
        )
        with cached(
            revisions_df.filter(isnull("held") | (revision >= col("held")))
        ) as changed_keys_df:
            updates_df = incoming_df.join(changed_keys_df, [*key_columns, "revision"])
            is_same_revision = col("held").eqNullSafe(revision)
            # A newer revision needs no staging: all its rows are in this batch, which a retry replays.
            if not changed_keys_df.filter(~is_same_revision).isEmpty():
                table.write(updates_df.filter(~is_same_revision), "overwrite")
            if partitions_to_merge := table.partitions_of(
                changed_keys_df.filter(is_same_revision)
            ):
                prior_df = table.read(partitions_to_merge).filter(is_prior_resend)
                table.rewrite(
                    prior_df.unionByName(
                        updates_df.filter(is_same_revision).drop("held")
                    ),
                    partitions_to_merge,
                )


def _with_batch_id(df: DataFrame, batch_id: int | None) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
