import pytest

from tests.support import assert_same_rows, list_data_files, create_df, line, rows_of
from waybill import load, open_processed
from waybill.cli import get_available_queries, main
from waybill.maintenance.summaries import Summary
from waybill.reports.volumes import daily_totals
from waybill.schema import PROCESSED_COLUMNS


@pytest.fixture
def config(spark, settings, tmp_path):
    path_keys = ("input_path", "curated_path", "processed_path")
    (tmp_path / "base.toml").write_text(
        "\n".join(f"{key} = '{getattr(settings, key)}'" for key in path_keys)
    )
    (tmp_path / "pilot.toml").write_text("country = 'GT'")
    return ["load", "--config", str(tmp_path / "base.toml")]


def test_load_with_environment_and_overrides(spark, settings, config):
    overrides = ["--end-date", "2025-02-28", "--country", ""]
    assert main([*config, "--environment", "pilot", *overrides]) == 0
    assert spark.read.parquet(settings.processed_path).count() == 2


def test_load_with_mixed_layouts(spark, settings, config, tmp_path):
    assert main([*config, "--mixed-layouts", str(tmp_path / "skipped")]) == 0
    assert spark.read.parquet(settings.processed_path).count() == 8


def test_load_with_repairs(spark, settings, config):
    with open(settings.input_path, "a", encoding="utf-8") as input_file:
        input_file.write("EC,20250301,22,12,ZPRE,A22,12,50,1,ST\n")
    assert main([*config, "--repair"]) == 0
    repaired_df = spark.read.parquet(settings.processed_path).filter(
        "repairs = 'decimal_comma'"
    )
    assert [row.precio for row in repaired_df.collect()] == [12.5]


def test_rebuild_applies_updated_delivery_types(spark, settings, config, tmp_path):
    (tmp_path / "promo.toml").write_text("bonus_types = ['Z04', 'Z05', 'ZVE1']")
    assert main(config) == 0
    assert main(["rebuild", *config[1:], "--environment", "promo"]) == 0
    processed_df = open_processed(spark, settings).read()
    assert (
        tuple(processed_df.columns) == PROCESSED_COLUMNS and processed_df.count() == 8
    )
    assert (
        processed_df.filter("tipo_entrega = 'ZVE1'").first().cantidad_total_estandar
        == 6.0
    )


def test_compact_preserves_column_missing_from_some_files(
    spark, settings, config, tmp_path
):
    (tmp_path / "safe.toml").write_text("layout = 'date_country'")
    append_settings = settings.override(layout="date_country", save_mode="append")
    raw_df = create_df(spark, [line(pais=" "), line(pais="007")])
    for batch_df in (raw_df.drop("ruta"), raw_df, raw_df.drop("ruta")):
        load(batch_df, append_settings)
    assert main(["compact", *config[1:]]) == 2
    assert main(["compact", *config[1:], "--environment", "safe"]) == 0
    assert len(list_data_files(settings.processed_path)) == 2
    assert_same_rows(
        rows_of(open_processed(spark, append_settings).read(), "pais", "ruta"),
        [(country, route) for country in ("", "007") for route in (None, 10, None)],
    )


def test_list_undo_and_expire_versions(
    spark, settings, config, tmp_path, capsys, next_program
):
    (tmp_path / "safe.toml").write_text("versioned = true")

    def run_command(name: str, *args: str) -> int:
        return main([name, *config[1:], "--environment", "safe", *args])

    assert run_command("rebuild") == 2
    assert run_command("load") == run_command("load", "--save-mode", "append") == 0
    assert (
        run_command("compact")
        == run_command("undo", "2")
        == run_command("rebuild")
        == 0
    )
    assert run_command("versions") == 0
    version_rows = [
        output_line.split("\t") for output_line in capsys.readouterr().out.splitlines()
    ]
    assert [(fields[2], fields[4], fields[5]) for fields in version_rows] == [
        ("load", "5", "possible"),
        ("load", "5", "done"),
        ("compact", "0", "-"),
        ("undo", "5", "-"),
        ("rebuild", "5", "possible"),
    ]
    assert run_command("retention") == 0
    assert "processed\t0\t8\t32\t" in capsys.readouterr().out
    next_program()
    assert (
        run_command("expire", "--retained-runs", "0") == 0
        and run_command("undo", "1") == 2
    )
    assert len(capsys.readouterr().out.splitlines()) == 4
    assert open_processed(spark, settings.override(versioned=True)).read().count() == 8


def test_reloading_one_country_preserves_other_countries(spark, settings, config):
    assert main(config) == 0
    rows_before = rows_of(
        open_processed(spark, settings).read(), "fecha_proceso", "pais", "material"
    )
    assert main(["reload", *config[1:], "--country", "EC"]) == 0
    reloaded_df = open_processed(spark, settings).read()
    assert rows_of(reloaded_df, "fecha_proceso", "pais", "material") == rows_before
    assert (
        reloaded_df.selectExpr("pais = 'EC'", "etl_timestamp").distinct().count() == 2
    )


def test_summarize_materializes_daily_totals_from_versioned_layers(
    spark, settings, config, tmp_path
):
    (tmp_path / "safe.toml").write_text("versioned = true")
    totals_path = str(tmp_path / "totals")
    versioned_args = [*config[1:], "--environment", "safe"]
    assert main(["summarize", totals_path, *config[1:]]) == 2
    assert (
        main(["load", *versioned_args])
        == main(["summarize", totals_path, *versioned_args])
        == 0
    )
    processed = open_processed(spark, settings.override(versioned=True))
    summary_df = Summary(processed, totals_path, daily_totals).table.read()
    assert_same_rows(rows_of(summary_df), rows_of(daily_totals(processed.read())))
    # One of the eight loaded lines has a non-finite value, so it is excluded from the totals.
    assert summary_df.groupBy().sum("line_count").first()[0] == 7


def test_user_errors_are_logged_without_traceback(config, caplog):
    assert main([*config, "--start-date", "2025-13-01"]) == 2
    assert main([*config, "--save-mode", "error"]) == 0
    assert main([*config, "--save-mode", "error"]) == 2
    assert main(["query", "quality_gate", "/nowhere"]) == 2
    assert all(
        message in caplog.text
        for message in ("YYYY-MM-DD", "already holds data", "/nowhere")
    )


def test_query_and_list_commands(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "stage_row_counts",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_available_queries())


def test_batch_append_and_release_commands(spark, settings, config, tmp_path):
    def run_command(name: str, *args: str) -> int:
        return main([name, *args, *config[1:], "--environment", "kept"])

    def count_rows() -> int:
        return open_processed(spark, settings.override(versioned=True)).read().count()

    (tmp_path / "kept.toml").write_text("versioned = true\nretained_runs = 0")
    assert (
        run_command("append", "depots", "0", settings.input_path)
        == run_command("release", "close")
        == 0
    )
    for batch_id, exit_code in (("0", 0), ("2", 2), ("1", 0)):
        assert (
            run_command("append", "depots", batch_id, settings.input_path, "--tidy")
            == exit_code
        )
    assert (
        count_rows() == 16
        and run_command("restore", "close") == 0
        and count_rows() == 8
    )
    assert run_command("verify", "close") == 0
    next(tmp_path.glob("processed/_versions/_write=0-*/*/part-*")).unlink()
    assert run_command("verify", "close") == 4
    assert run_command("withdraw", "close") == 0 and run_command("verify", "close") == 2
