"""Incremental loads by arrival time, and deduplication of lines delivered more than once."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from waybill.operators.sizing import estimate_num_tasks
from waybill.plans.layers import (
    DEFAULT_SETTINGS,
    get_accepted_lines,
    with_standard_quantity,
)
from waybill.schema import DATE_KEY, LINE_COLUMNS
from waybill.settings import Settings
from waybill.sinks.partitioned import PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArrivalWindow:
    """The arrival-time interval `[since, until)` covered by one numbered load.

    Either bound may be None. A window with no upper bound also matches null arrival times.
    """

    load_no: int
    since: datetime | None = None
    until: datetime | None = None

    def holds(self, arrival_time: Column) -> Column:
        meets_lower_bound = (
            lit(True) if self.since is None else arrival_time >= self.since
        )
        if self.until is None:
            return meets_lower_bound | arrival_time.isNull()
        return meets_lower_bound & (arrival_time < self.until)


def load_arrivals(
    raw_df: DataFrame,
    path: str,
    window: ArrivalWindow,
    settings: Settings = DEFAULT_SETTINGS,
) -> PartitionedTable:
    """Load the accepted lines of one arrival window into the table at `path`, exactly once.

    A completed load writes a marker file next to the data and is skipped on reruns. Each load has
    its own subpartition within each date, so retrying a load that failed before writing its marker
    overwrites its partial output. Files from other loads are never read or modified.
    """
    lines_df = get_accepted_lines(
        raw_df.filter(window.holds(col("recibido_en"))), settings
    )
    output_df = with_standard_quantity(lines_df, settings).select(
        *LINE_COLUMNS, "cantidad_estandar", lit(window.load_no).alias("load_no")
    )
    table = PartitionedTable(
        raw_df.sparkSession,
        path,
        output_df.schema,
        settings.output_format,
        (DATE_KEY, "load_no"),
    )
    marker_dir = table.folder / "_finished_loads"
    marker_name = str(window.load_no)
    if (marker_dir / marker_name).exists():
        log.info("load %d of %s is already done", window.load_no, path)
    else:
        table.write(output_df, "overwrite")
        marker_dir.mark(marker_name)
    return table


def deduplicate_lines(lines_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deduplicate cleaned lines, adding a `copies` count and the first and last arrival times.

    The single shuffle is sized by row count; pass an upper bound as `row_count` to skip counting.
    """
    repartitioned_df = lines_df.repartition(
        estimate_num_tasks(lines_df, row_count), *LINE_COLUMNS
    )
    return repartitioned_df.groupBy(*LINE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("recibido_en").alias("first_received"),
        F.max("recibido_en").alias("last_received"),
    )
