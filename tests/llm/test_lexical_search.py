import math
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.llm.support import documents, generate_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    create_df,
    rows_of,
)
from waybill.llm.best_position import ImpactLists
from waybill.llm.lexical_search import index_documents, search_documents
from waybill.llm.queries import ranked_documents
from waybill.llm.stored_index import StoredIndex

QUERY_SCHEMA = "item_id string, text string"


def build_impact_lists(impacts: np.ndarray, doc_ids: np.ndarray) -> ImpactLists:
    list_idx, doc_idx = np.nonzero(impacts)
    return ImpactLists(
        doc_ids, np.count_nonzero(impacts, axis=1), doc_idx, impacts[list_idx, doc_idx]
    )


def brute_force_search(docs: list, queries: list, k: int) -> list[tuple]:
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_terms = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    query_terms = defaultdict(set)
    num_docs = len(doc_terms)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    for query_id, text in queries:
        query_terms[query_id].update(tokenize(text))

    def bm25_impact(term_freqs: Counter, term: bytes) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 10 + 90 * term_freqs.total() * num_docs // total_length
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm)
        )

    results = []
    for query_id, terms in query_terms.items():
        scores = sorted(
            (-sum(bm25_impact(term_freqs, term) for term in terms), doc_id)
            for doc_id, term_freqs in doc_terms
        )
        top_k = enumerate(scores[:k], 1)
        results += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return results


@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=30),
        elements=st.integers(0, 3),
    ),
    st.integers(1, 5),
)
def test_best_position_search_returns_exact_top_k(impacts, k):
    doc_ids = np.random.default_rng(0).permutation(impacts.shape[1])
    result = build_impact_lists(impacts, doc_ids).top(np.arange(0, len(impacts), 2), k)
    expected = sorted(
        (-total, doc_id)
        for total, doc_id in zip(impacts[::2].sum(axis=0), doc_ids)
        if total
    )
    assert list(zip(-result.scores, result.ids)) == expected[:k]


def test_best_position_search_stops_earlier_than_threshold_algorithm():
    # Each of the top three documents ranks first in one list and close behind in the others. After
    # reading one position per list, the last-read impacts sum to 27, but the impacts at the best
    # positions sum to only 3.
    impacts = np.ones((3, 1_000), np.int64)
    impacts[:, :3] = [[9, 5, 1], [1, 9, 5], [5, 1, 9]]
    result = build_impact_lists(impacts, np.arange(1_000)).top(np.arange(3), 1)
    assert (result.ids.tolist(), result.scores.tolist(), result.scored) == (
        [0],
        [15],
        3,
    )


def test_search_continues_when_threshold_equals_kth_score():
    result = build_impact_lists(np.ones((1, 100), np.int64), np.arange(100)[::-1]).top(
        np.arange(1), 2
    )
    assert result.ids.tolist() == [0, 1]


def test_edge_case_rows_across_shards_and_blocks(spark):
    regular_docs = [(i, f"all {generate_text(i % 20, 30, 60)}") for i in range(40)]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, "?!"),
        (None, "all É"),
        (53, "ALL É_é"),
        (53, "ALL É_é"),
    ]
    docs = [
        *regular_docs,
        *edge_cases,
        (54, f"{generate_text(7, 100_000, 60)} all needle"),
    ]
    queries = [
        ("a", generate_text(1, 8, 60)),
        ("b", "É É"),
        ("b", "needle"),
        (None, generate_text(2, 5, 60)),
    ]
    queries += [
        ("a", generate_text(1, 8, 60)),
        ("c", None),
        ("d", ""),
        ("e", "absent"),
        ("f", "all"),
    ]
    index_dfs = [
        index_documents(documents(spark, batch, True)) for batch in (docs[:9], docs[9:])
    ]
    queries_df = create_df(spark, queries, QUERY_SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS query_id"
    )
    result_df = search_documents(
        index_dfs[0].union(index_dfs[1]), queries_df, k=3, block_terms=5
    )
    assert_same_rows(rows_of(result_df), brute_force_search(docs, queries, 3))


def test_stored_index_matches_brute_force_after_adds_and_removes(spark, tmp_path):
    initial_batch = [(i, f"all {generate_text(i % 9, 30, 60)}") for i in range(20)] + [
        (20, None),
        (21, ""),
    ]
    duplicate_batch = [(30, "all needle"), (None, "needle")]
    single_doc_batch = [(40, "needle in a lone shard")]
    queries = [
        ("a", generate_text(1, 8, 60)),
        ("b", "needle lone"),
        ("c", None),
        (None, "all"),
    ]
    index = StoredIndex(spark, str(tmp_path))
    queries_df = create_df(spark, queries, QUERY_SCHEMA)
    assert index.search(queries_df).isEmpty()
    for batch in (
        initial_batch,
        duplicate_batch,
        duplicate_batch,
        single_doc_batch,
        [],
    ):
        index.add(documents(spark, batch, clashing=True))
    all_docs = initial_batch + 2 * duplicate_batch + single_doc_batch
    assert_same_rows(
        rows_of(index.search(queries_df, k=3)), brute_force_search(all_docs, queries, 3)
    )

    removed_ids = [0, 1, 1, 10, 19, 40, 99, None]
    index.remove(
        documents(spark, [(doc_id, None) for doc_id in removed_ids], clashing=True)
    )
    remaining_docs = [doc for doc in all_docs if doc[0] not in removed_ids]
    assert_same_rows(
        rows_of(index.search(queries_df, k=3)),
        brute_force_search(remaining_docs, queries, 3),
    )
    postings_df = index.lists_for(create_df(spark, [("d", "needle")], QUERY_SCHEMA))
    assert len(postings_df.inputFiles()) <= 2 < len(index.table.read().inputFiles())


def test_zero_idf_term_returns_no_results(spark):
    docs = documents(spark, ["all"] * 600 + ["all rare"])
    queries_df = create_df(spark, [("a", "all"), ("b", "all rare")], QUERY_SCHEMA)
    result_df = search_documents(index_documents(docs), queries_df)
    assert rows_of(result_df, "query_id", "rank", "doc_id") == [("b", 1, 600)]


def test_ranked_documents_matches_sql(spark):
    assert_matches_sql(spark, ranked_documents, data_dir("sf0.01"))
