from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables, golden
from tests.support import data_dir
from waybill import Settings

# The tests run many tiny query plans, so the JVM's optimizing compiler only adds overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("waybill-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # As on a cluster, Python workers cannot import the package from the working directory.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A UTC+05:45 offset exposes any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def next_program(monkeypatch):
    """Return a function that simulates a restart, so existing files belong to an earlier process."""

    def simulate_restart():
        for module in ("folders", "table"):
            monkeypatch.setattr(f"waybill.sinks.{module}.OWN_FILES", "part-next")

    return simulate_restart


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sf0.001", "awkward"])
def tables_dir(request, awkward_dir) -> str:
    """Return a data directory, parametrized over the generated and the edge-case tables."""
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return default settings that read the golden extract and write to a temporary directory."""
    (tmp_path / "extract.csv").write_text(golden.INPUT_CSV, encoding="utf-8")
    return Settings(input_path=str(tmp_path / "extract.csv")).under(str(tmp_path))
