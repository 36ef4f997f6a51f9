from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, isnull, when

from tests.support import (
    RESEND_SCHEMA,
    list_data_files,
    create_df,
    line,
    rows_of,
    utc_datetime,
)
from waybill import load, quality_gate
from waybill.maintenance.arrivals import ArrivalWindow, load_arrivals
from waybill.maintenance.corrections import upsert_transports, prepare_revised_lines
from waybill.maintenance.requests import replay_history, resolve_requests
from waybill.schema import LOAD_TIME_COLUMN
from waybill.sinks.folders import Folder
from waybill.sinks.partitioned import PartitionedTable
from waybill.sources.tables import read_table


def test_upsert_moves_transports_and_rewrites_only_affected_partitions(spark, tmp_path):
    initial_keys = [(1, 20250101), (2, 20250102), (None, 20250102), (3, 20250103)]
    initial_df = create_df(
        spark,
        [
            line(transporte=transport, fecha_proceso=key)
            for transport, key in initial_keys
        ],
    )
    initial_df = prepare_revised_lines(quality_gate(initial_df))
    table = PartitionedTable(spark, str(tmp_path / "table"), initial_df.schema)
    table.write(initial_df)
    unaffected_files = list_data_files(tmp_path / "table" / "fecha_proceso=20250103")

    revisions = [(1, 20250105, 1), (1, 20250102, 2), (1, 20250102, 2)]
    revisions += [(9, 20250104, 1), (None, 20250103, 1)]
    updates = [
        line(transporte=transport, fecha_proceso=key, revision=rev)
        for transport, key, rev in revisions
    ]
    updates = prepare_revised_lines(
        quality_gate(create_df(spark, updates, RESEND_SCHEMA))
    )
    assert upsert_transports(table, updates) == {"20250101", "20250102", "20250104"}
    merged_rows = rows_of(table.read(), "transporte", "fecha_proceso", "revision")
    assert set(merged_rows) == {
        (1, 20250102, 2),
        (2, 20250102, 0),
        (None, 20250102, 0),
        (3, 20250103, 0),
        (9, 20250104, 1),
    }
    assert len(merged_rows) == 6

    upsert_transports(table, updates)
    assert (
        rows_of(table.read(), "transporte", "fecha_proceso", "revision") == merged_rows
    )
    assert (
        list_data_files(tmp_path / "table" / "fecha_proceso=20250103")
        == unaffected_files
    )


def test_arrival_window_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    cutoff = utc_datetime(2025, 3, 1)
    path = str(tmp_path / "table")
    raw_df = create_df(
        spark, [line(), line(recibido_en=cutoff), line(recibido_en=None)]
    )
    load_arrivals(raw_df, path, ArrivalWindow(1, until=cutoff))
    first_load_files = list_data_files(path)
    load_arrivals(raw_df, path, ArrivalWindow(1, until=cutoff))
    assert list_data_files(path) == first_load_files

    def raise_interrupt(_folder, _name):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "mark", raise_interrupt)
        load_arrivals(raw_df, path, ArrivalWindow(2, since=cutoff))
    table = load_arrivals(raw_df, path, ArrivalWindow(2, since=cutoff))
    assert rows_of(table.read(), "load_no") == [(1,), (2,), (2,)]
    assert first_load_files.items() <= list_data_files(path).items()
    assert [folder.name for folder in Path(path).glob("fecha*")] == [
        "fecha_proceso=20250214"
    ]


def test_replayed_history_matches_actual_run_output(spark, settings, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "entregas")
    requests_df = read_table(spark, awkward_dir, "ejecuciones").filter(
        "ejecucion_id <> 9"
    )
    resolved_df = resolve_requests(requests_df)
    accepted_df = requests_df.join(
        resolved_df.filter("status = 'ok'"), "ejecucion_id", "left_semi"
    )

    run_id_exprs = []
    for request in (
        accepted_df.orderBy("solicitado_en", "ejecucion_id").toArrow().to_pylist()
    ):
        run_settings = settings.override(
            start_date=request["fecha_inicio"] or None,
            end_date=request["fecha_fin"] or None,
            country=request["pais"],
        )
        has_arrived = col("recibido_en") <= request["solicitado_en"]
        result = load(raw_df.filter(has_arrived | isnull("recibido_en")), run_settings)
        run_id_exprs.append(
            when(col(LOAD_TIME_COLUMN) == result.loaded_at, request["ejecucion_id"])
        )
    counts_df = (
        result.processed.read()
        .groupBy("fecha_proceso", "pais", coalesce(*run_id_exprs))
        .count()
    )
    assert rows_of(replay_history(resolved_df, quality_gate(raw_df))) == rows_of(
        counts_df
    )
