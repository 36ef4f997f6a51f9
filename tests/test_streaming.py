"""Test that streaming output matches batch output across batch splits, restarts and retries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    RESEND_SCHEMA,
    query_duckdb,
    assert_same_rows,
    list_data_files,
    create_df,
    line,
    rows_of,
    utc_datetime,
)
from waybill import LayoutError
from waybill.schema import LINE_COLUMNS, LOAD_TIME_COLUMN
from waybill.sources.tables import read_table
from waybill.streaming import ingest, repeats, resends, totals
from waybill.streaming.runtime import read_file_stream

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)


def delete_last_commits(base_dir: Path):
    """Simulate each stream crashing after writing its last batch but before committing it."""
    for commits_dir in base_dir.glob("*/_checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream a table as three files, with a restart and a batch retry after the second."""

    def run(table_name, run_stream):
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        schema = read_table(spark, awkward_dir, table_name).schema
        chunk_size = len(rows) // 3 + 1
        input_dir.mkdir()
        for parts in ((2, 0), (1,)):
            delete_last_commits(tmp_path)
            for part in parts:
                pq.write_table(
                    rows.slice(part * chunk_size, chunk_size),
                    input_dir / f"{part}.parquet",
                )
            table = run_stream(
                read_file_stream(spark, str(input_dir), schema, maxFilesPerTrigger=1)
            )
        return table.read()

    return run


@pytest.mark.parametrize("output_format", ["parquet", "csv"])
def test_streamed_layers_match_batch(feed, settings, awkward_dir, output_format):
    settings, layers = settings.override(output_format=output_format), []

    def run_stream(raw_df):
        layers[:] = ingest.refresh_layers(raw_df, settings)
        return layers[1]

    processed_df = feed("entregas", run_stream)
    expected = rows_of(query_duckdb(awkward_dir, "FROM processed"))
    assert_same_rows(rows_of(processed_df.drop(LOAD_TIME_COLUMN)), expected)
    assert processed_df.filter(processed_df[LOAD_TIME_COLUMN].isNull()).isEmpty()
    assert layers[0].read().count() == len(expected)
    for table in layers:
        with pytest.raises(LayoutError, match="stream"):
            table.write(table.read(), "append")


def test_daily_totals_stream_matches_batch(feed, tmp_path, awkward_dir):
    actual_df = feed(
        "entregas",
        lambda df: totals.start_daily_totals_stream(df, f"{tmp_path}/t").wait(),
    )
    expected_sql = """
        SELECT pais, fecha_proceso, count(*), sum(routine), sum(bonus),
            sum(precio * is_routine::INTEGER), sum(precio * is_bonus::INTEGER), month_key
        FROM measured GROUP BY ALL
    """
    assert_same_rows(
        rows_of(actual_df), rows_of(query_duckdb(awkward_dir, expected_sql))
    )


def test_dedup_stream_matches_batch(feed, tmp_path, awkward_dir):
    actual_df = feed(
        "entregas", lambda df: repeats.start_dedup_stream(df, f"{tmp_path}/t").wait()
    )
    expected = query_duckdb(
        awkward_dir, f"SELECT DISTINCT {LINE_COLUMNS_SQL} FROM loaded"
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected))


def test_resend_stream_keeps_latest_revision(spark, feed, tmp_path, awkward_dir):
    table = resends.write_initial_extract(
        read_table(spark, awkward_dir, "entregas"), f"{tmp_path}/t"
    )
    actual_df = feed(
        "reenvios", lambda df: resends.start_resend_stream(df, table).wait()
    )
    expected_sql = f"""
        SELECT {LINE_COLUMNS_SQL}, units, revision
        FROM (FROM loaded UNION ALL FROM resent)
        QUALIFY revision = max(revision) OVER (PARTITION BY pais, fecha_proceso)
    """
    assert_same_rows(
        rows_of(actual_df.drop("batch_id")),
        rows_of(query_duckdb(awkward_dir, expected_sql)),
    )


def test_stale_resend_does_not_rewrite_files(spark, tmp_path):
    table = resends.write_initial_extract(
        create_df(spark, [line(), line(pais="GT")]), f"{tmp_path}/t"
    )

    def process_resend(revision):
        resend_df = create_df(spark, [line(revision=revision)], RESEND_SCHEMA)
        resend_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", RESEND_SCHEMA)
        resends.start_resend_stream(stream_df, table).wait()
        return list_data_files(table.path)

    other_country_files = list_data_files(
        f"{table.path}/fecha_proceso=20250214/pais=GT"
    )
    process_resend(2)
    assert process_resend(2) == process_resend(1)
    assert (
        list_data_files(f"{table.path}/fecha_proceso=20250214/pais=GT")
        == other_country_files
        != {}
    )
    assert rows_of(table.read(), "pais", "revision") == [
        ("EC", 2),
        ("EC", 2),
        ("GT", 0),
    ]


def test_quality_monitor_raises_and_clears_alert(spark, tmp_path):
    def write_batch(num_valid, num_invalid):
        rows = (
            [line(pais=None, recibido_en=None)]
            + [line()] * num_valid
            + [line(precio="x")] * num_invalid
        )
        create_df(spark, rows).coalesce(1).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )

    write_batch(6, 3)
    raw_df = read_file_stream(spark, f"{tmp_path}/inbox", create_df(spark, []).schema)
    job = totals.start_quality_monitor(
        raw_df, f"{tmp_path}/t", every="100 milliseconds"
    )
    try:
        for num_valid, metrics in (
            (0, (9, 3, False)),
            (1, (10, 3, True)),
            (2, (12, 3, False)),
        ):
            write_batch(num_valid, 0)
            job.query.processAllAvailable()
            assert rows_of(job.table.read()) == [
                (utc_datetime(2025, 2, 15, 6), "EC", *metrics, 202502)
            ]
    finally:
        job.query.stop()
