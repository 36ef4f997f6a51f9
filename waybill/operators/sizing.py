"""Size estimates for broadcast joins and task counts for high-cardinality aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def estimate_num_tasks(df: DataFrame, row_count: int | None = None) -> int:
    """Return the number of tasks needed at `ROWS_PER_TASK` rows each, and at least one per core.

    Spark's partial aggregation keeps all of a scan task's groups in memory. Repartitioning by key
    into this many tasks first keeps memory per task constant at any data size. This triggers a
    count unless `row_count` gives the number of rows or an upper bound.
    """
    row_count = df.count() if row_count is None else row_count
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(row_count / ROWS_PER_TASK), num_cores)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold. Triggers no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
