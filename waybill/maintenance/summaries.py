"""Materialized summaries of a versioned table, refreshed after reruns, appends and undos.

The source's commit log tracks which version last changed each partition, and each refresh records
the source version it read in the same commit as its rows. A refresh therefore scans only the
partitions changed since the previous one, regardless of table size, and an interrupted refresh has
no effect. Partitions are fully recomputed rather than updated with deltas, so distinct counts,
medians and ranks stay exact.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from waybill.operators.columns import ColumnError
from waybill.sinks.table import LayoutError
from waybill.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The recomputed `partitions` and the summary's `version` after a refresh."""

    partitions: set[str]
    version: int


@dataclass(frozen=True)
class Summary:
    """The result of `summarize(source.read())`, stored at `path` and partitioned like `source`.

    `summarize` must keep the partition columns and compute each partition independently, e.g. with
    an aggregation or window whose keys include those columns.
    """

    source: VersionedTable
    path: str
    summarize: Callable[[DataFrame], DataFrame]

    @cached_property
    def table(self) -> VersionedTable:
        """The summary table as of the last refresh."""
        schema = self.summarize(self.source.read(())).schema
        partition_columns = self.source.partition_by
        if missing_columns := [
            name for name in partition_columns if name not in schema.names
        ]:
            raise ColumnError(
                f"a summary of {self.source.path} must keep {', '.join(missing_columns)}"
            )
        return VersionedTable(
            self.source.spark, self.path, schema, partition_by=partition_columns
        )

    def stale_partitions(self) -> set[str]:
        """Return the partitions changed since the last refresh, without reading any data files."""
        table = self.table.pinned()
        return self._stale(table, self.source.pinned())

    def refresh(self, everything: bool = False) -> RefreshResult:
        """Update the summary to the latest source version in a single commit.

        Partitions that are now empty are removed from the summary. Compacting or expiring the
        source does not make partitions stale, and nothing is written if none are stale. If two
        refreshes run concurrently, the one that finishes last fails with a `ConflictError`.

        Set `everything` for a full refresh after changing `summarize` or recreating the source.
        """
        # Pin the summary first, so the source snapshot is never older than the data it reflects.
        table = self.table.pinned()
        source = self.source.pinned()
        if everything:
            stale_partitions = (
                source.changed_partitions(0) | table.stored_partitions().keys()
            )
        else:
            stale_partitions = self._stale(table, source)
        if not stale_partitions:
            return RefreshResult(stale_partitions, table.at.number)

        source_details = {
            "source_version": source.at.number,
            "source_commit": source.at.id,
        }
        with table.transaction("refresh", **source_details) as staged_table:
            staged_table.rewrite(
                self.summarize(source.read(stale_partitions)), stale_partitions
            )
        log.info(
            "%s: %d partitions now follow version %d",
            self.path,
            len(stale_partitions),
            source.at.number,
        )
        return RefreshResult(stale_partitions, self.table.log.latest().number)

    def _stale(self, table: VersionedTable, source: VersionedTable) -> set[str]:
        last_refresh = table.log.last("refresh", table.at)
        if last_refresh is None:
            return source.changed_partitions(0)
        source_version = last_refresh.details["source_version"]
        source_commit = last_refresh.details["source_commit"]
        if not source.log.holds(source_version, source_commit):
            raise LayoutError(
                f"{self.path} summarizes another table than the one at {source.path}"
            )
        # Also check the summary's own partitions, which change when a refresh is undone.
        return source.changed_partitions(source_version) | table.changed_partitions(
            last_refresh.number
        )
