"""Replace exactly the rows of a date range and country, regardless of the table's partitioning.

An `overwrite` load replaces only the partitions it has rows for. This drops other countries' rows
in those partitions, and leaves a date stale once all its lines are withdrawn. A reload avoids both
problems: its scope ends up containing only the run's rows, and rows outside it are unchanged.

Only partitions with existing or new rows in scope are rewritten, in a single Spark write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waybill.functions.dates import to_date_key_literal
from waybill.operators.rules import fails_any, filter_by_rules
from waybill.plans.job import (
    RECORDED_SETTINGS,
    Load,
    get_commit_log,
    curated_table,
    processed_table,
)
from waybill.plans.layers import curated_layer, processed_layer, scope_rules
from waybill.plans.stored import open_processed
from waybill.settings import Settings, SettingsError
from waybill.sinks.commit_log import ConflictError, Transaction, Version
from waybill.sinks.manifest import merged_schema
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedReload:
    """An uncommitted reload of versioned layers, written but visible only through `preview`."""

    raw: DataFrame
    settings: Settings
    preview: Load
    transaction: Transaction

    def commit(self, max_attempts: int = 5) -> Load:
        """Commit both layers atomically.

        A concurrent run may have modified the same partitions. If it changed only rows outside the
        scope (e.g. a reload of another country), the reload is retried on top of it, up to
        `max_attempts` attempts in total. If it changed rows in scope, a `ConflictError` is raised
        with the conflicting partitions.
        """
        try:
            version = self.transaction.commit()
        except ConflictError as conflict:
            base_version = self.transaction.base
            latest_table = open_processed(self.raw.sparkSession, self.settings)
            in_scope_changes_df = filter_by_rules(
                latest_table.changes_since(base_version), scope_rules(self.settings)
            )
            if conflicting_partitions := latest_table.partitions_of(
                in_scope_changes_df
            ):
                raise ConflictError(
                    conflict.table, conflicting_partitions, base_version.number
                ) from None
            if max_attempts <= 1:
                raise
            log.info(
                "%s, but not within this run's scope; reloading on top of that",
                conflict,
            )
            retry = stage_reload(
                self.raw, self.settings, self.preview.loaded_at, latest_table.at
            )
            return retry.commit(max_attempts - 1)
        return self.preview.published_as(version)

    def abort(self) -> None:
        """Delete the staged rows without committing them."""
        self.transaction.abort()


def reload(
    raw_df: DataFrame, settings: Settings, loaded_at: datetime | None = None
) -> Load:
    """Replace the processed rows for the dates and country in `settings` with those from `raw_df`.

    The curated layer holds this run's rows, as after an overwrite; the save mode is ignored. Columns
    present in only the table or only the feed are filled with nulls on the other side. Reloading is
    idempotent apart from the load time, and a retry completes an interrupted reload.

    Unversioned layers must use Parquet or ORC, so the existing schema can be read from the files.
    """
    if settings.versioned:
        return stage_reload(raw_df, settings, loaded_at).commit()
    return _write_scope(raw_df, settings, None, loaded_at)


def stage_reload(
    raw_df: DataFrame,
    settings: Settings,
    loaded_at: datetime | None = None,
    base: Version | None = None,
) -> StagedReload:
    """Stage a `reload` on top of `base` (the latest version by default) without committing it."""
    if not settings.versioned:
        raise SettingsError("only a reload of versioned layers can be staged")
    details = {
        name: getattr(settings, name)
        for name in RECORDED_SETTINGS
        if name != "save_mode"
    }
    with get_commit_log(raw_df.sparkSession, settings).begin(
        "reload", base, **details
    ).staging() as txn:
        return StagedReload(
            raw_df, settings, _write_scope(raw_df, settings, txn, loaded_at), txn
        )


def _write_scope(
    raw_df: DataFrame,
    settings: Settings,
    txn: Transaction | None,
    loaded_at: datetime | None,
) -> Load:
    if settings.layout == "date_folders":
        raise SettingsError("only the partitioned layouts can be reloaded")
    spark = raw_df.sparkSession
    loaded_at = loaded_at or datetime.now(UTC)
    curated_df = curated_layer(raw_df, settings)
    rules = scope_rules(settings)
    table = _with_stored_columns(
        processed_layer(curated_df, settings, loaded_at), settings, txn
    )
    snapshot = curated_table(spark, settings, curated_df.schema, txn)
    snapshot.write(curated_df)

    new_df = processed_layer(snapshot.read(), settings, loaded_at)
    date_keys = range(
        to_date_key_literal(settings.first_day),
        to_date_key_literal(settings.last_day) + 1,
    )
    partitions_in_range = {
        name
        for name in table.stored_partitions()
        if int(name.split("/")[0]) in date_keys
    }
    existing_df = filter_by_rules(table.read(partitions_in_range), rules)
    affected_partitions = table.partitions_of(
        existing_df.unionByName(new_df, allowMissingColumns=True)
    )
    # Only partitions shared by several countries have out-of-scope rows to preserve.
    is_shared = bool(settings.country) and "pais" not in table.partition_by
    preserved_df = table.read(affected_partitions if is_shared else ()).filter(
        fails_any(rules)
    )
    output_df = preserved_df.unionByName(new_df, allowMissingColumns=True)
    if txn:
        table.rewrite(output_df, affected_partitions, amends=is_shared)
    else:
        table.rewrite(output_df, affected_partitions)
    log.info("%s: %d partitions are rewritten", table.path, len(affected_partitions))
    return Load(snapshot, table, loaded_at)


def _with_stored_columns(
    new_df: DataFrame, settings: Settings, txn: Transaction | None
) -> PartitionedTable | VersionedTable:
    """Return the processed table with `new_df`'s schema merged in, so no columns are dropped."""
    table = processed_table(new_df.sparkSession, settings, StructType(), txn)
    table.check_layout()
    table.recover()
    schemas = [new_df.schema]
    if table.has_data():
        schemas.insert(
            0, open_processed(table.spark, settings, txn and txn.base).schema
        )
    return replace(table, schema=merged_schema(schemas).toNullable())
