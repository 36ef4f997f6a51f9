import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import AnalysisException

from tests.llm.support import collect_by_id
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    create_df,
    rows_of,
)
from waybill.llm.queries import embedding_codes
from waybill.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    nearest_entries,
    read_codebooks,
    write_codebooks,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def small_points_strategy(max_points: int):
    shapes = st.tuples(st.integers(1, max_points), st.just(3))
    return arrays(np.int64, shapes, elements=st.integers(-3, 3))


@given(small_points_strategy(20), small_points_strategy(12))
def test_equal_average_search_finds_first_nearest_centroid(points, centroids):
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    nearest, min_distances, _ = nearest_entries(points, centroids)
    assert nearest.tolist() == distances.argmin(axis=1).tolist()
    assert min_distances.tolist() == distances.min(axis=1).tolist()


def test_search_prunes_only_when_lower_bound_exceeds_best_distance():
    centroids = np.array([[1, 1], [1, -1], [5, 5], [-9, -9]])
    nearest, min_distances, num_computed = nearest_entries(
        np.zeros((1, 2), np.int64), centroids
    )
    assert (nearest.tolist(), min_distances.tolist(), num_computed) == ([0], [2], 2)


def test_single_iteration_with_edge_case_vectors_matches_hand_computed_result(spark):
    valid_rows = [(2, [5.0, 1.0]), (1, [-0.1, 1.0]), (3, [-1.0, 1.0]), (3, [-1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
        [1.0] * 4,
    ]
    vectors = [
        *valid_rows,
        (None, [4.0, 1.0]),
        *[(0, vector) for vector in invalid_vectors],
    ]
    vectors = (
        create_df(spark, vectors, VECTOR_SCHEMA)
        .repartition(3)
        .selectExpr("*", "7 AS vector", "8 AS code")
    )
    codebooks = fit_codebooks(vectors, parts=2, entries=2, rounds=1, scale=2)
    # The first subvectors cluster into (-1, -2, -2), whose mean is floored to -2, and (10, 8). The
    # second subvectors all tie, so the second centroid gets no points and is left unchanged.
    assert codebooks.entries.tolist() == [[[-2], [9]], [[2], [2]]]

    decoded_df = decode_vectors(encode_vectors(vectors, codebooks), codebooks)
    low_cluster = (b"\0\0", [-0.75, 1.25], 7)
    high_cluster = (b"\1\0", [4.75, 1.25], 7)
    expected = [
        (1, 1, *low_cluster),
        (3, 0, *low_cluster),
        (3, 0, *low_cluster),
        (2, 1, *high_cluster),
        (None, 1, *high_cluster),
    ]
    assert_same_rows(
        rows_of(decoded_df, "vec_id", "error", "code", "decoded", "vector"),
        expected + [(0, None, None, None, 7)] * len(invalid_vectors),
    )
    invalid_codes_df = create_df(spark, [(b"\2\0",), (b"\0",), (b"",)], "code binary")
    assert (
        rows_of(decode_vectors(invalid_codes_df, codebooks), "decoded") == [(None,)] * 3
    )
    with pytest.raises(ValueError, match="256 entries"):
        fit_codebooks(vectors, entries=257)


@pytest.mark.parametrize("count", [0, 5])
def test_reloaded_codebooks_produce_same_codes(spark, tmp_path, count):
    df = create_df(
        spark, [(i, [i / 3, -i / 7, 1.0, i % 2.0]) for i in range(5)], VECTOR_SCHEMA
    )
    fitted = fit_codebooks(df.limit(count), parts=2, entries=3, rounds=1, scale=64)
    write_codebooks(spark, fitted, f"{tmp_path}/books")
    reloaded = read_codebooks(spark, f"{tmp_path}/books")
    assert np.array_equal(reloaded.entries, fitted.entries) and reloaded.scale == 64
    before, after = [
        collect_by_id(encode_vectors(df, codebooks), "vec_id")
        for codebooks in (fitted, reloaded)
    ]
    assert before == after
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_codebooks(spark, fitted, f"{tmp_path}/books")


def test_handles_few_vectors_and_null_labels(spark, tmp_path):
    rows = [(i, [float(i % 17)] * 8, None if i > 1 else 5) for i in (1, 2, 3)]
    create_df(spark, rows, f"{VECTOR_SCHEMA}, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows_by_id = collect_by_id(embedding_codes(spark, str(tmp_path)), "vec_id")
    assert [rows_by_id[i]["code"] for i in (1, 2, 3)] == ["00" * 8, "01" * 8, "02" * 8]
    assert {row["label_error"] for row in rows_by_id.values()} == {0}


def test_embedding_codes_query_matches_sql(spark):
    assert_matches_sql(spark, embedding_codes, data_dir("sf0.01"))
