"""The command line: load extracts, maintain the stored layers, or run a query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from waybill.landing.records import load_landing
from waybill.landing.repair import load_repaired
from waybill.maintenance.compaction import compact
from waybill.maintenance.feeds import load_batch, compact_and_expire_layers
from waybill.maintenance.releases import ReleaseManager
from waybill.maintenance.reloads import reload
from waybill.maintenance.summaries import Summary
from waybill.maintenance.versions import (
    convert_to_versioned_layers,
    expire_runs,
    list_versions,
    preview_expiry,
    undo_run,
)
from waybill.operators.columns import ColumnError
from waybill.plans.job import read_extract, rebuild_processed, run
from waybill.plans.stored import open_curated, open_layers, open_processed
from waybill.reports.volumes import daily_totals
from waybill.settings import SAVE_MODES, Settings, SettingsError, read_settings
from waybill.sinks.commit_log import ConflictError
from waybill.sinks.retention import HistoryError
from waybill.sinks.table import LayoutError, OutputExistsError
from waybill.sources.landing_area import read_landing_area

log = logging.getLogger("waybill")

PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")
QUERY_MODULES = (
    "waybill.plans.queries",
    "waybill.plans.steps",
    "waybill.landing.queries",
    "waybill.quality.queries",
    "waybill.maintenance.queries",
    "waybill.reports.queries",
    "waybill.models.queries",
)


def get_available_queries() -> dict[str, Callable]:
    """Return the public query functions by name. Each takes `(spark, data_dir)`."""
    return {
        name: query_fn
        for module in map(importlib.import_module, QUERY_MODULES)
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and query_fn.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid settings, columns or
    paths, 3 if a concurrent run modified the same dates (safe to retry), and 4 if a release fails
    its integrity check."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except ConflictError as error:
        log.error("%s", error)
        return 3
    except (
        SettingsError,
        ColumnError,
        HistoryError,
        LayoutError,
        OutputExistsError,
    ) as error:
        log.error("%s", error)
        return 2
    except AnalysisException as error:
        if error.getCondition() not in PATH_ERROR_CLASSES:
            raise
        log.error("%s", error)
        return 2


def _load(arguments: argparse.Namespace) -> None:
    settings = _load_settings(
        arguments, "start_date", "end_date", "country", "save_mode"
    )
    spark = _get_spark_session()
    if arguments.mixed_layouts:
        files_df, lines_df = read_landing_area(spark, settings.input_path)
        load_landing(files_df, lines_df, settings, skipped_path=arguments.mixed_layouts)
    elif arguments.repair:
        load_repaired(*read_landing_area(spark, settings.input_path), settings)
    else:
        run(spark, settings)


def _reload(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments, "start_date", "end_date", "country")
    reload(read_extract(_get_spark_session(), settings), settings)


def _append(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    settings = _load_settings(arguments, "input_path")
    load_batch(
        read_extract(spark, settings), settings, arguments.feed, arguments.number
    )
    if arguments.tidy:
        for path in compact_and_expire_layers(spark, settings).left:
            print(path)


def _rebuild(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    curated = open_curated(_get_spark_session(), settings)
    rebuild_processed(
        curated.read(), settings, read_at=curated.at if settings.versioned else None
    )


def _compact(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    if settings.layout == "date_folders":
        raise SettingsError("only the partitioned layouts can be compacted")
    table = open_processed(_get_spark_session(), settings)
    if settings.versioned:
        log.info("%s: %d partitions are merged", table.path, len(table.compact()))
        return
    file_counts_df = compact(table)
    files_before, files_after = file_counts_df.agg(
        F.sum("files_before"), F.sum("files_after")
    ).first()
    log.info(
        "%s: %s files are now %s", settings.processed_path, files_before, files_after
    )


def _summarize(arguments: argparse.Namespace) -> None:
    processed = open_layers(_get_spark_session(), _load_settings(arguments)).processed
    Summary(processed, arguments.path, daily_totals).refresh(arguments.everything)


def _adopt(arguments: argparse.Namespace) -> None:
    version = convert_to_versioned_layers(
        _get_spark_session(), _load_settings(arguments)
    )
    log.info("the layers are at version %d", version.number)


def _versions(arguments: argparse.Namespace) -> None:
    for version in list_versions(
        _get_spark_session(), _load_settings(arguments)
    ).collect():
        print(*["-" if value is None else value for value in version], sep="\t")


def _undo(arguments: argparse.Namespace) -> None:
    undo_run(_get_spark_session(), _load_settings(arguments), arguments.run)


def _release(arguments: argparse.Namespace) -> None:
    ReleaseManager(_get_spark_session(), _load_settings(arguments)).create(
        arguments.name, arguments.version
    )


def _withdraw(arguments: argparse.Namespace) -> None:
    ReleaseManager(_get_spark_session(), _load_settings(arguments)).withdraw(
        arguments.name
    )


def _verify(arguments: argparse.Namespace) -> int:
    report_df = ReleaseManager(_get_spark_session(), _load_settings(arguments)).verify(
        arguments.name
    )
    mismatches = (
        report_df.filter("NOT unchanged")
        .orderBy(*report_df.columns)
        .drop("unchanged")
        .collect()
    )
    for row in mismatches:
        log.error("%s is damaged on %s: %d rows were sealed, and %d can be read", *row)
    return 4 if mismatches else 0


def _restore(arguments: argparse.Namespace) -> None:
    version_or_release = (
        int(arguments.wanted) if arguments.wanted.isdecimal() else arguments.wanted
    )
    layers = ReleaseManager(_get_spark_session(), _load_settings(arguments)).restore(
        version_or_release, arguments.days
    )
    log.info("the layers are at version %d", layers.version.number)


def _retention(arguments: argparse.Namespace) -> None:
    preview_df = preview_expiry(_get_spark_session(), _load_settings(arguments))
    for row in (preview_df.columns, *sorted(preview_df.collect())):
        print(*row, sep="\t")


def _expire(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments).override(retained_runs=arguments.retained_runs)
    for path in expire_runs(_get_spark_session(), settings).left:
        print(path)


def _query(arguments: argparse.Namespace) -> None:
    result_df = get_available_queries()[arguments.name](
        _get_spark_session(), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _list(_arguments: argparse.Namespace) -> None:
    for name, query_fn in get_available_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _load_settings(arguments: argparse.Namespace, *override_keys: str) -> Settings:
    overrides = {key: getattr(arguments, key) or None for key in override_keys}
    return read_settings(arguments.config, arguments.environment, **overrides)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("waybill").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--config", required=True, help="TOML file with the base settings"
        )
        subparser.add_argument(
            "--environment", help="lay <environment>.toml, beside it, over them"
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load, "load CSV extracts into both layers")
    reload_parser = add_command(
        "reload", _reload, "replace exactly the rows of some dates and a country"
    )
    for subparser in (load_parser, reload_parser):
        subparser.add_argument("--start-date", help="first day to load, YYYY-MM-DD")
        subparser.add_argument("--end-date", help="last day to load, YYYY-MM-DD")
        subparser.add_argument("--country", help="load only this country, such as EC")
    load_parser.add_argument("--save-mode", choices=SAVE_MODES)
    read_mode_group = load_parser.add_mutually_exclusive_group()
    read_mode_group.add_argument(
        "--repair",
        action="store_true",
        help="read each file by its own header, repair damaged lines and skip redelivered files",
    )
    read_mode_group.add_argument(
        "--mixed-layouts",
        metavar="SKIPPED_PATH",
        help="read each file by its own header, and list the unusable files at this path",
    )
    append_parser = add_command(
        "append", _append, "add a feed's next batch to versioned layers, just once"
    )
    append_parser.add_argument("feed", help="any name; each feed has its own numbers")
    append_parser.add_argument("number", type=int, help="from 0, without gaps")
    append_parser.add_argument("input_path", help="the CSV files of this batch")
    append_parser.add_argument(
        "--tidy", action="store_true", help="then merge small folders, and expire"
    )
    add_command("rebuild", _rebuild, "write the dates in curated to processed again")
    add_command("compact", _compact, "merge the small files of the processed table")
    summarize_parser = add_command(
        "summarize",
        _summarize,
        "update stored daily totals on the dates that runs have changed",
    )
    summarize_parser.add_argument("path", help="the folder of the totals")
    summarize_parser.add_argument(
        "--everything", action="store_true", help="work out all dates again"
    )
    add_command(
        "adopt", _adopt, "turn plain layers into the first version of versioned ones"
    )
    add_command(
        "versions", _versions, "list the unexpired versions of versioned layers"
    )
    undo_parser = add_command(
        "undo", _undo, "take one run out of the tables; later runs stay in force"
    )
    undo_parser.add_argument(
        "run", type=int, help="its version, or its number in a plain table's history"
    )
    release_parser = add_command(
        "release", _release, "seal a version, and keep it through every expiry"
    )
    withdraw_parser = add_command("withdraw", _withdraw, "let a release expire")
    verify_parser = add_command(
        "verify", _verify, "check that a release is still stored as it was sealed"
    )
    for subparser in (release_parser, withdraw_parser, verify_parser):
        subparser.add_argument("name", help="of the release, such as close-2025-02")
    release_parser.add_argument("--version", type=int, help="by default the newest")
    restore_parser = add_command(
        "restore", _restore, "make an earlier version the newest one again"
    )
    restore_parser.add_argument(
        "wanted", metavar="version", help="its number, or the name of its release"
    )
    restore_parser.add_argument(
        "--days", nargs=2, metavar=("FIRST", "LAST"), help="only these dates"
    )
    add_command(
        "retention",
        _retention,
        "show what each number of retained runs keeps and frees",
    )
    expire_parser = add_command(
        "expire",
        _expire,
        "give up undoing old runs, and print the folders that may now be removed",
    )
    expire_parser.add_argument(
        "--retained-runs", type=int, help="how many runs stay undoable"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=get_available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser
