from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from waybill.operators.graphs import connected_components, follow_chains
from waybill.workspace import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    release,
    scratch,
    get_shared_dir,
    run_concurrently,
)


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def session(master, checkpoint_dir=None):
    """Return a mock SparkSession, since tests cannot start a cluster."""
    spark = Mock()
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    spark.conf.get.side_effect = conf.get
    sc = spark.sparkContext
    sc.master = master
    sc.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master))


def test_shared_dir_defaults_to_warehouse_in_local_mode():
    assert get_shared_dir(session("local[2]")) == "file:/warehouse"


def test_scratch_context_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch(spark):
        inner_dfs = run_concurrently(
            spark, lambda n: materialize(spark.range(n), "inside"), [1, 2]
        )
        table_dirs = [get_table_dir(df) for df in inner_dfs]
        assert all(table_dir.is_dir() for table_dir in table_dirs)
    assert (
        not any(table_dir.exists() for table_dir in table_dirs)
        and outer_df.count() == 3
    )


def test_release_accepts_only_materialized_dataframes(spark):
    df = materialize(spark.range(3), "numbers")
    table_dir = get_table_dir(df)
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(table_dir)))
    release(df)
    assert not table_dir.exists()


def test_materialize_preserves_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    run_concurrently(
        spark, lambda n: materialize(spark.range(n).distinct(), "numbers"), range(4)
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value


@pytest.mark.parametrize("walk", [connected_components, follow_chains])
def test_graph_algorithms_delete_intermediate_results(spark, walk):
    edges_df = spark.range(20).selectExpr("id + 1 AS source", "id AS target")
    with scratch(spark):
        result_df = walk(edges_df, "source", "target")
        assert result_df.count() == 20
        assert list(get_table_dir(result_df).parent.iterdir()) == [
            get_table_dir(result_df)
        ]


def test_run_concurrently_preserves_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly load")
    try:
        results = run_concurrently(
            spark,
            lambda i: (i, sc.getLocalProperty("spark.job.description")),
            range(20),
        )
    finally:
        sc.setJobDescription(None)
    assert results == [(i, "nightly load") for i in range(20)]
