from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests import golden
from tests.support import assert_same_rows, create_df, line, rows_of, utc_datetime
from waybill import curated_layer, processed_layer, quality_gate
from waybill.operators.columns import ColumnError, standardize_headers
from waybill.plans.job import read_extract
from waybill.plans.stages import stage_row_counts
from waybill.quality.rejects import get_rejected_lines
from waybill.schema import LOAD_TIME_COLUMN, PROCESSED_COLUMNS


@pytest.fixture
def raw(spark, settings):
    return read_extract(spark, settings)


def build_processed_df(raw_df, settings, **overrides):
    settings = settings.override(**overrides)
    return processed_layer(curated_layer(raw_df, settings), settings)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("infer_types", [True, False])
def test_processed_layer_matches_golden_rows(
    spark, settings, configured, ansi, infer_types
):
    with configured({"spark.sql.ansi.enabled": ansi}):
        raw_df = read_extract(spark, settings.override(infer_types=infer_types))
        processed_df = build_processed_df(raw_df, settings)
        assert tuple(processed_df.columns) == PROCESSED_COLUMNS
        assert_same_rows(
            rows_of(processed_df.drop(LOAD_TIME_COLUMN)), golden.EXPECTED_PROCESSED_ROWS
        )


def test_stage_counts(raw):
    assert rows_of(stage_row_counts(raw), "step_no", "rows_in", "rows_out") == list(
        zip(
            range(1, 9),
            [21, *golden.EXPECTED_STAGE_ROW_COUNTS],
            golden.EXPECTED_STAGE_ROW_COUNTS,
        )
    )


def test_rejected_lines_include_reason(raw):
    assert dict(rows_of(get_rejected_lines(raw), "transporte", "reason")) == {
        9: "missing_pais",
        10: "missing_fecha_proceso",
        11: "missing_tipo_entrega",
        12: "missing_material",
        13: "missing_unidad",
        14: "bad_cantidad",
        15: "bad_cantidad",
        16: "bad_precio",
        17: "bad_precio",
        18: "bad_unidad",
        19: "bad_tipo_entrega",
    }


def test_quality_gate_is_idempotent(raw):
    valid_df = quality_gate(raw)
    assert_same_rows(rows_of(quality_gate(valid_df)), rows_of(valid_df))


@pytest.mark.parametrize(
    ("changes", "rows"),
    [
        ({"country": "EC"}, 5),
        ({"country": "ec"}, 0),
        ({"country": ""}, 8),
        ({"bonus_types": ["Z04"]}, 6),
        ({"valid_types": []}, 0),
        ({"start_date": "2025-02-28", "end_date": "2025-03-01"}, 3),
    ],
)
def test_settings_filter_rows(raw, settings, changes, rows):
    assert build_processed_df(raw, settings, **changes).count() == rows


@pytest.mark.parametrize(
    ("changes", "case", "expected"),
    [
        ({"units_per_case": 2.5}, 1, (5.0, 5.0, 5.0, 90.0, 0.0)),
        ({"bonus_types": ["ZPRE"]}, 1, (40.0, 40.0, 80.0, 90.0, 90.0)),
        ({"valid_units": ["KG"]}, 18, (None, None, None, 0.0, 0.0)),
    ],
)
def test_settings_affect_measures(raw, settings, changes, case, expected):
    measures = ("cantidad_estandar", "cantidad_rutina", "cantidad_total_estandar")
    case_df = build_processed_df(raw, settings, **changes).filter(
        col("transporte") == case
    )
    assert rows_of(case_df, *measures, "valor_rutina", "valor_bonificacion") == [
        expected
    ]


def test_extra_columns_are_curated_only_and_optional_columns_may_be_missing(raw):
    curated_df = curated_layer(raw.drop("ruta").withColumn("Nº Guía", lit("7")))
    assert "no_guia" in curated_df.columns
    assert processed_layer(curated_df).columns == [
        n for n in PROCESSED_COLUMNS if n != "ruta"
    ]


def test_missing_required_column_is_named_in_error(raw):
    with pytest.raises(ColumnError, match="cantidad"):
        curated_layer(raw.drop("cantidad"))


def test_duplicate_headers_raise_and_empty_headers_get_positional_names(spark):
    two_column_df = spark.range(1).select("id", "id")
    assert standardize_headers(two_column_df.toDF("a.b", "%")).columns == [
        "a_b",
        "col_2",
    ]
    with pytest.raises(ColumnError, match="pais"):
        standardize_headers(two_column_df.toDF("País", "PAIS"))


def test_date_column_is_converted_to_date_keys(spark):
    raw_df = create_df(spark, [line()]).withColumn(
        "fecha_proceso", lit(date(2025, 3, 9))
    )
    assert rows_of(curated_layer(raw_df), "fecha_proceso") == [(20250309,)]


def test_audit_columns_can_be_selected(raw, settings):
    audit_df = processed_layer(
        curated_layer(raw),
        settings,
        utc_datetime(2025, 7, 1, 3),
        ["etl_entorno", LOAD_TIME_COLUMN],
    )
    assert set(rows_of(audit_df)) == {("develop", utc_datetime(2025, 7, 1, 3))}
