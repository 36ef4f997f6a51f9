import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, create_df
from waybill.llm.block_max import BlockMaxIndex, SparseVectors
from waybill.llm.queries import toxicity_scores
from waybill.llm.toxicity import filter_toxic_docs, fit_toxicity, score_toxicity
from waybill.sources.tables import read_table

# Made-up placeholders for toxic terms.
TOXIC_WORDS = ("grimlock", "snarfle")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(*np.nonzero(dense), dense[dense > 0], len(dense))


def words(text: str) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode()))


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_text(i, 40) + (f" {TOXIC_WORDS[i % 2]}" if i % 5 == 0 else "")
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (999, 1),
        (300, 0),
        (301, 0),
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (300, None), (301, ""), (None, "x")]
    )
    return docs, create_df(spark, labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


@pytest.mark.parametrize("long_lists", [0, 10, 40])
@pytest.mark.parametrize("seed", range(5))
def test_index_returns_exact_top_k_by_dot_product(seed, long_lists):
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 5, (3_000, 40)) * (rng.random((3_000, 40)) < 0.1) / 4
    index = BlockMaxIndex.of(to_sparse_vectors(dense), 40, long_lists)
    nearest = index.search(to_sparse_vectors(dense[:400]), 7)
    assert nearest.blocks_opened < 400 * len(index.blocks)
    for query, neighbour_ids, scores in zip(dense, nearest.vectors, nearest.products):
        dot_products = dense @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(7, np.count_nonzero(dot_products))
        ]
        assert neighbour_ids[scores > 0].tolist() == expected.tolist()
        assert scores[scores > 0].tolist() == dot_products[expected].tolist()


def test_neighbours_and_cosine_similarities_match_reference_tf_idf(spark):
    docs, labels = [
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    ]
    model = fit_toxicity(docs, labels, emphasis=1)
    rows_by_id = collect_by_id(score_toxicity(docs, model))
    term_freqs = {doc_id: words(row["text"]) for doc_id, row in rows_by_id.items()}
    vocabulary = {term for doc_id in model.ids for term in term_freqs[doc_id]}
    doc_freq = Counter(
        term for tf in term_freqs.values() for term in tf.keys() & vocabulary
    )
    term_index = {term: i for i, term in enumerate(vocabulary)}

    def vectorize(tf: Counter) -> np.ndarray:
        idf = {
            term: math.log((1 + len(term_freqs)) / (1 + doc_freq.get(term, 1))) + 1
            for term in tf
        }
        weights = {term: (1 + math.log(tf[term])) * idf[term] for term in tf}
        dense = np.zeros(len(vocabulary))
        known_terms = list(tf.keys() & vocabulary)
        dense[[term_index[term] for term in known_terms]] = [
            weights[term] for term in known_terms
        ]
        return dense / (math.hypot(*weights.values()) or 1)

    example_matrix = np.array(
        [vectorize(term_freqs[doc_id]) for doc_id in model.ids]
    ).T.copy()
    for doc_id, row in rows_by_id.items():
        vector = vectorize(term_freqs[doc_id])
        cosines = dict(zip(model.ids, vector[vector > 0] @ example_matrix[vector > 0]))
        top_cosines = sorted(filter(None, cosines.values()), reverse=True)[:15]
        assert [neighbour["cosine"] for neighbour in row["evidence"]] == pytest.approx(
            top_cosines, abs=1e-6
        )
        assert [
            cosines[neighbour["id"]] for neighbour in row["evidence"]
        ] == pytest.approx(top_cosines, abs=1e-6)


def test_boosts_discriminative_terms_and_returns_evidence_for_clean_texts(spark, model):
    texts = [f"You {TOXIC_WORDS[0].upper()}, you", generate_text(1, 40)]
    toxic, clean = (
        score_toxicity(documents(spark, texts), model).sort("doc_id").collect()
    )
    assert len(toxic.evidence) == 15 and toxic.score > 0.9
    assert {(neighbour.id % 10, neighbour.label) for neighbour in toxic.evidence} == {
        (0, 1)
    }
    assert (
        tuple(clean.evidence[0]) == (1, 0, pytest.approx(1, abs=1e-6))
        and clean.score < 0.1
    )
    idf = [np.log((1 + 304) / (1 + doc_freq)) + 1 for doc_freq in (1, 31, 30)]
    assert np.sort(model.weights)[-3:] == pytest.approx(
        [idf[0], 8 * idf[1], 8 * idf[2]]
    )


def test_scores_and_filters_edge_case_texts(spark, model):
    long_text = generate_text(1, 50_000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} {' '.join(TOXIC_WORDS * 800)}",
        TOXIC_WORDS[1],
        TOXIC_WORDS[1],
    ]
    docs = documents(spark, texts, clashing=True)
    scores = [
        row["score"]
        for _, row in sorted(collect_by_id(score_toxicity(docs, model)).items())
    ]
    assert (
        scores[2] < scores[0] == scores[1] < 0.1 < scores[3]
        and scores[4] == scores[5] > 0.9
    )
    filtered_df = filter_toxic_docs(docs, model)
    assert {0, 1, 2} <= collect_by_id(filtered_df).keys() <= {
        0,
        1,
        2,
        3,
    } and preserves_extra_columns(filtered_df)
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_training_sample_respects_size_limits(corpus):
    assert len(fit_toxicity(*corpus, max_examples=100).ids) <= 100
    index = fit_toxicity(*corpus, max_postings=300).index
    assert 200 < len(index.weights) + np.count_nonzero(index.blocks) <= 300


def test_flags_nothing_without_examples_of_both_classes(spark, corpus):
    docs, labels = corpus
    scored_df = score_toxicity(docs, fit_toxicity(docs.limit(0), labels))
    assert scored_df.select("score").distinct().collect() == [(0.5,)]
    assert (
        filter_toxic_docs(docs, fit_toxicity(docs, labels.filter("toxic = 0"))).count()
        == docs.count()
    )


def test_held_out_precision_and_recall(spark):
    rows_by_id = collect_by_id(toxicity_scores(spark, data_dir("sf0.1")))
    labels = read_table_rows("labels", "sf0.1")
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1]
    assert all(rows_by_id[row["doc_id"]]["held_out"] for row in held_out)
    example_ids = {
        doc_id for row in rows_by_id.values() for doc_id in row["nearest_examples"]
    }
    assert not any(rows_by_id[doc_id]["held_out"] for doc_id in example_ids)
    flagged_labels = [
        row["toxic"] for row in held_out if rows_by_id[row["doc_id"]]["predicted"]
    ]
    assert sum(flagged_labels) >= 0.95 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.85 * sum(row["toxic"] for row in held_out)
