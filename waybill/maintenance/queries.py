"""Maintenance jobs for the deliveries, resends and run requests in a data directory.

Jobs that write data use a new directory on shared storage and return the data read back from it.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from waybill.maintenance import arrivals, corrections, feeds, requests, reruns, versions
from waybill.maintenance.arrivals import ArrivalWindow
from waybill.maintenance.history import RunHistory
from waybill.maintenance.releases import ReleaseManager
from waybill.maintenance.reloads import reload, stage_reload
from waybill.maintenance.summaries import Summary
from waybill.plans import inputs, layers
from waybill.plans.job import load, processed_table
from waybill.plans.queries import ECUADOR_FEBRUARY_SCOPE, LATE_WINTER_SCOPE
from waybill.plans.readback import union_layers, read_rows_with_run_number
from waybill.plans.stored import open_layers
from waybill.reports.volumes import daily_totals
from waybill.schema import CORE_COLUMNS, DATE_KEY
from waybill.sinks.partitioned import PartitionedTable
from waybill.sources.tables import read_table
from waybill.workspace import materialize, new_scratch_path

FEBRUARY_SCOPE = {"start_date": "2025-02-01", "end_date": "2025-02-28"}


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run request against its environment and return its status and row count."""
    resolved_df = requests.resolve_requests(
        read_table(spark, data_dir, "ejecuciones"),
        read_table(spark, data_dir, "entornos"),
    )
    return requests.count_rows_in_scope(
        resolved_df, inputs.read_raw_deliveries(spark, data_dir)
    )


def run_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed row counts after all requested runs, with the run that wrote each date."""
    resolved_df = requests.resolve_requests(read_table(spark, data_dir, "ejecuciones"))
    valid_df = layers.quality_gate(inputs.read_raw_deliveries(spark, data_dir))
    return requests.replay_history(resolved_df, valid_df)


def rerun_impact_preview(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2025-02-01",
    end_date: str = "2025-02-28",
    country: str = "EC",
) -> DataFrame:
    """Preview which rows a single-country rerun from the resends would replace, keep or delete."""
    settings = layers.DEFAULT_SETTINGS.override(
        start_date=start_date, end_date=end_date
    )
    existing_df = layers.get_accepted_lines(
        inputs.read_raw_deliveries(spark, data_dir), settings
    )
    incoming_df = layers.get_accepted_lines(
        inputs.read_raw_resends(spark, data_dir), settings
    )
    return reruns.compute_rerun_impact(existing_df, incoming_df, country)


def resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that each corrected extract adds to or removes from the original."""
    original_df = inputs.read_accepted_deliveries(spark, data_dir)
    return reruns.diff_resends(
        original_df, inputs.read_accepted_resends(spark, data_dir)
    )


def late_rows_rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to reprocess for each country because of late-arriving lines."""
    return reruns.find_late_date_ranges(
        inputs.read_accepted_deliveries(spark, data_dir)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness by country and arrival delay, to size a daily load's lookback window."""
    return reruns.profile_arrival_delays(
        inputs.read_accepted_deliveries(spark, data_dir)
    )


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each corrected extract is usable, is current, and arrived out of order."""
    return reruns.audit_resends(inputs.read_raw_resends(spark, data_dir))


def merge_corrected_transports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent transports, replacing their earlier lines, and return the stored deliveries."""
    original_df = corrections.prepare_revised_lines(
        inputs.read_accepted_deliveries(spark, data_dir)
    )
    table = PartitionedTable(
        spark, new_scratch_path(spark, "merged"), original_df.schema
    )
    table.write(original_df)
    resends_df = corrections.prepare_revised_lines(
        inputs.read_accepted_resends(spark, data_dir)
    )
    corrections.upsert_transports(table, resends_df)
    return table.read()


def incremental_load_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally with cutoffs on 1 March and 1 June 2025. Repeating a load is a no-op."""
    march_cutoff = datetime(2025, 3, 1, tzinfo=UTC)
    june_cutoff = datetime(2025, 6, 1, tzinfo=UTC)
    first_window = ArrivalWindow(1, until=march_cutoff)
    second_window = ArrivalWindow(2, march_cutoff, june_cutoff)
    raw_df = inputs.read_raw_deliveries(spark, data_dir)
    path = new_scratch_path(spark, "incremental")
    for window in (
        first_window,
        second_window,
        second_window,
        ArrivalWindow(3, since=june_cutoff),
    ):
        table = arrivals.load_arrivals(raw_df, path, window)
    return table.read()


def deduplicated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated lines, recording how often and when each was received."""
    raw_count = inputs.read_raw_deliveries(spark, data_dir).count()
    deduplicated_df = arrivals.deduplicate_lines(
        inputs.read_accepted_deliveries(spark, data_dir), raw_count
    )
    table = PartitionedTable(
        spark, new_scratch_path(spark, "deduplicated"), deduplicated_df.schema
    )
    table.write(deduplicated_df)
    return table.read()


def undo_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after three overwrite runs and an undo of the second (Ecuador)."""
    resends_df = inputs.read_raw_resends(spark, data_dir)
    run_dfs = [
        _build_run_rows(1, inputs.read_raw_deliveries(spark, data_dir)),
        _build_run_rows(2, resends_df, **ECUADOR_FEBRUARY_SCOPE),
        _build_run_rows(3, resends_df, **LATE_WINTER_SCOPE),
    ]
    history = RunHistory(
        PartitionedTable(spark, new_scratch_path(spark, "undone"), run_dfs[0].schema)
    )
    for run_no, run_df in enumerate(run_dfs, 1):
        history.overwrite(run_no, run_df)
    history.undo(2)
    return history.table.read().select(*CORE_COLUMNS, "run_no")


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per date, rows freed by expiring the first of three reruns and left after two undos.

    The `middle` columns describe the table after undoing the second rerun, and the `final` columns
    after also undoing the third. Run 0 is the initial load, written before history tracking began.
    """
    settings = inputs.create_output_settings(spark, "retention").override(
        retained_runs=2
    )
    initial_df = _build_run_rows(0, inputs.read_raw_deliveries(spark, data_dir))
    table = processed_table(spark, settings, initial_df.schema)
    table.write(initial_df)
    history = RunHistory(table)
    resends_df = inputs.read_raw_resends(spark, data_dir)
    for run_no, scope in enumerate(
        ({"end_date": "2025-02-10"}, FEBRUARY_SCOPE, LATE_WINTER_SCOPE), 1
    ):
        history.overwrite(run_no, _build_run_rows(run_no, resends_df, **scope))

    def count_rows(step: str, df: DataFrame) -> DataFrame:
        return df.groupBy(DATE_KEY, "run_no").count().withColumn("moment", lit(step))

    counts_df = materialize(count_rows("before", history.replaced_rows()), "counts")
    versions.expire_runs(spark, settings)
    counts_df = counts_df.union(
        materialize(count_rows("after", history.replaced_rows()), "counts")
    )
    versions.undo_run(spark, settings, 2)
    counts_df = counts_df.union(
        materialize(count_rows("middle", table.read()), "counts")
    )
    versions.undo_run(spark, settings, 3)
    counts_df = counts_df.union(count_rows("final", table.read()))
    # Include dates that were only written by an undone run.
    counts_df = counts_df.union(count_rows("undone", history.replaced_rows()))

    pivoted = counts_df.groupBy(DATE_KEY).pivot(
        "moment", ["before", "after", "middle", "final"]
    )
    daily_df = pivoted.agg(F.max("run_no").alias("run"), F.sum("count").alias("rows"))
    daily_df = daily_df.fillna(
        0, [name for name in daily_df.columns if name.endswith("_rows")]
    )
    freed_rows = (col("before_rows") - col("after_rows")).alias("freed_rows")
    return daily_df.select(
        DATE_KEY, freed_rows, "middle_run", "middle_rows", "final_run", "final_rows"
    )


def retention_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage cost, in rows, of each retention length after a load and two reruns."""
    settings = inputs.create_output_settings(spark, "costs").override(versioned=True)
    load(inputs.read_raw_deliveries(spark, data_dir), settings)
    for scope in (FEBRUARY_SCOPE, LATE_WINTER_SCOPE):
        load(inputs.read_raw_resends(spark, data_dir), settings.override(**scope))
    return versions.preview_expiry(spark, settings).drop("kept_bytes", "freed_bytes")


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored versions to find the lines added or removed by Ecuador's February rerun."""
    settings = inputs.create_output_settings(spark, "changes").override(versioned=True)
    initial_load = load(inputs.read_raw_deliveries(spark, data_dir), settings)
    rerun = load(
        inputs.read_raw_resends(spark, data_dir),
        settings.override(**ECUADOR_FEBRUARY_SCOPE),
    )
    derived_columns = set(rerun.processed.schema.names) - set(CORE_COLUMNS)
    return rerun.processed.changes_since(initial_load.version, derived_columns).select(
        *CORE_COLUMNS, "change"
    )


def undo_compacted_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both layers after rolling back an accidental duplicate append of February.

    Before the rollback, resent lines are appended to some of the same dates, the table is compacted
    and its first run is expired. The rollback preserves the resent lines.
    """
    raw_df = inputs.read_raw_deliveries(spark, data_dir)
    settings = inputs.create_output_settings(spark, "mistake").override(
        versioned=True, save_mode="append"
    )
    load(raw_df, settings)
    duplicate_load = load(raw_df, settings.override(**FEBRUARY_SCOPE))
    load(
        inputs.read_raw_resends(spark, data_dir), settings.override(**LATE_WINTER_SCOPE)
    ).processed.compact()
    versions.expire_runs(spark, settings.override(retained_runs=2))
    versions.undo_run(spark, settings, duplicate_load.version)
    return union_layers(open_layers(spark, settings), CORE_COLUMNS)


def overlapping_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after committing concurrent reloads of two countries on overlapping dates.

    Ecuador's February and Guatemala's late winter then contain only their resent lines. All other
    rows still come from the initial load, even though the table is partitioned only by date.
    """
    settings = inputs.create_output_settings(spark, "reloaded").override(versioned=True)
    initial_load = load(inputs.read_raw_deliveries(spark, data_dir), settings)
    resends_df = inputs.read_raw_resends(spark, data_dir)
    scopes = ECUADOR_FEBRUARY_SCOPE, {**LATE_WINTER_SCOPE, "country": "GT"}
    staged_reloads = [
        stage_reload(resends_df, settings.override(**scope)) for scope in scopes
    ]
    return read_rows_with_run_number(
        [initial_load, *[staged.commit() for staged in staged_reloads]]
    ).select(*CORE_COLUMNS, "run_no")


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily totals across two reruns and an undo, reading only changed dates.

    Ecuador's February is reloaded, then the late winter, and then the Ecuador rerun is undone.
    `is_recomputed` flags the dates whose totals were recomputed after the initial load.
    """
    settings = inputs.create_output_settings(spark, "summarized").override(
        versioned=True
    )
    processed = load(inputs.read_raw_deliveries(spark, data_dir), settings).processed
    summary = Summary(processed, new_scratch_path(spark, "totals"), daily_totals)
    initial_refresh = summary.refresh()
    resends_df = inputs.read_raw_resends(spark, data_dir)
    ecuador_rerun = load(resends_df, settings.override(**ECUADOR_FEBRUARY_SCOPE))
    summary.refresh()
    load(resends_df, settings.override(**LATE_WINTER_SCOPE))
    versions.undo_run(spark, settings, ecuador_rerun.version)
    summary.refresh()
    totals_df = summary.table.read(version_column="version")
    return totals_df.withColumn(
        "is_recomputed", col("version") > initial_refresh.version
    ).drop("version")


def release_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after restoring February from a release whose run has expired.

    The initial load is released, a rerun from the resends overwrites the late winter, and all
    history is expired. `is_resent` flags the rerun's rows, which remain only in March.
    """
    settings = inputs.create_output_settings(spark, "restored").override(
        versioned=True, retained_runs=0
    )
    initial_load = load(inputs.read_raw_deliveries(spark, data_dir), settings)
    releases = ReleaseManager(spark, settings)
    releases.create("close")
    load(
        inputs.read_raw_resends(spark, data_dir), settings.override(**LATE_WINTER_SCOPE)
    )
    versions.expire_runs(spark, settings)
    restored_table = releases.restore("close", tuple(FEBRUARY_SCOPE.values())).processed
    is_resent = (col("version") > initial_load.version).alias("is_resent")
    return restored_table.read(version_column="version").select(
        *CORE_COLUMNS, is_resent
    )


def release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date, whether a release still matches its manifest and whether it was restated.

    After the release, Ecuador's February is reloaded from the resends and all history is expired.
    """
    settings = inputs.create_output_settings(spark, "audited").override(
        versioned=True, retained_runs=0
    )
    load(inputs.read_raw_deliveries(spark, data_dir), settings)
    releases = ReleaseManager(spark, settings)
    releases.create("close")
    reload(
        inputs.read_raw_resends(spark, data_dir),
        settings.override(**ECUADOR_FEBRUARY_SCOPE),
    )
    versions.expire_runs(spark, settings)
    integrity_df = (
        releases.verify("close")
        .groupBy(DATE_KEY)
        .agg(every("unchanged").alias("is_intact"))
    )
    audit_df = (
        releases.restatements("close")
        .join(integrity_df, DATE_KEY, "left")
        .fillna(True, "is_intact")
    )
    is_restated = (~col("unchanged")).alias("is_restated")
    return audit_df.select(DATE_KEY, "sealed_rows", "rows", "is_intact", is_restated)


def retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both layers after loading three batches split by arrival time and retrying two.

    The layers are compacted and expired before the second retry, so it cannot be detected from
    the run history.
    """
    raw_df = inputs.read_raw_deliveries(spark, data_dir)
    received_at = col("recibido_en")
    settings = inputs.create_output_settings(spark, "batches").override(
        versioned=True, retained_runs=0
    )
    march_cutoff = datetime(2025, 3, 1, tzinfo=UTC)
    may_cutoff = datetime(2025, 5, 1, tzinfo=UTC)
    batch_col = (
        when(received_at < march_cutoff, 0)
        .when(received_at < may_cutoff, 1)
        .otherwise(2)
    )
    for batch_id in (0, 1, 1, 2):
        feeds.load_batch(
            raw_df.filter(batch_col == batch_id), settings, "depots", batch_id
        )
    feeds.compact_and_expire_layers(spark, settings, fan_in=2)
    stored_layers = feeds.load_batch(
        raw_df.filter(batch_col == 0), settings, "depots", 0
    )
    return union_layers(stored_layers, CORE_COLUMNS)


def _build_run_rows(run_no: int, raw_df: DataFrame, **scope: str) -> DataFrame:
    settings = layers.DEFAULT_SETTINGS.override(**scope)
    curated_df = layers.curated_layer(raw_df, settings)
    processed_df = layers.processed_layer(curated_df, settings, datetime.now(UTC))
    return processed_df.withColumn("run_no", lit(run_no))
