"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity.

Every word is a feature, and every word of every labelled example is indexed. Plain TF-IDF finds
neighbours on the same topic whether or not they are toxic, so terms associated with the toxic label
are boosted, in both the examples and the texts being scored.

Votes are weighted by cosine similarity and calibrated to a probability by logistic regression. It is
fitted on out-of-fold votes, so an example never affects its own term boosts or neighbour index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from waybill.llm.batches import (
    column,
    lists,
    map_partitions,
    pack_rows,
    text_of,
    with_text_columns,
)
from waybill.llm.block_max import BlockMaxIndex, TopKResult, SparseVectors
from waybill.llm.words import TokenizedTexts, count_pairs
from waybill.workspace import materialize, release

DEFAULT_THRESHOLD = 0.7
NUM_FOLDS = 3
# Document frequencies are counted per (fold, label) group, plus this group for the whole corpus.
CORPUS_GROUP = 2 * NUM_FOLDS
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
CHI_SQUARE_THRESHOLD = 10.83
# A term's toxic rate must exceed the base rate by this fraction of the gap from the base rate to 1.
MIN_LIFT = 0.6
# Prior for the calibration coefficients: toxic vote weight, clean vote weight and intercept.
PRIOR = np.array([4.0, -4.0, 0.0])
PRIOR_STRENGTH = 0.3
# Weights are quantized to multiples of this so that their products sum exactly, in any order.
QUANTIZATION_STEP = 2.0**-24
SCORE_SCHEMA = (
    "score double, evidence array<struct<id: bigint, label: int, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples, their sorted term hashes and the calibration coefficients.

    `weights` holds each term's inverse document frequency, including any boost. Its last entry is
    the weight for out-of-vocabulary terms, which are given a document frequency of 1.
    """

    terms: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    curve: np.ndarray


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    neighbours: int = 15,
    emphasis: float = 8.0,
    max_examples: int = 20_000,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that `labels_df` marks 1 (toxic) or 0, joined on integer id.

    The sample is limited to the `max_examples` labelled ids with the smallest hashes. It determines
    which terms are boosted by `emphasis`; 1 gives plain TF-IDF. For each label, whole texts are
    indexed up to half of `max_postings`, at one posting per distinct word in a text. Document
    frequencies come from all of `docs_df`. Null ids and other labels are ignored. Identical texts are
    deduplicated, and conflicting labels resolve to toxic. If an input is empty, all texts score 0.5.
    """
    texts_df = docs_df.select(text_of(text_col), column(id_col).cast("bigint")).toDF(
        "text", "id"
    )
    id_labels = labels_df.select(
        column(id_col).cast("bigint"), column(label_col).cast("int")
    ).toDF("id", "label")
    id_labels = id_labels.dropna().filter(col("label").isin(0, 1)).groupBy("id")
    sample_df = id_labels.agg(F.max("label").alias("label")).orderBy(
        xxhash64("id"), "id"
    )
    sample_df = texts_df.join(broadcast(sample_df.limit(max_examples)), "id").groupBy(
        "text"
    )
    sample_df = sample_df.agg(F.min("id").alias("id"), F.max("label").alias("label"))
    sample_df = sample_df.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
    sample_df = materialize(sample_df, "labelled-sample")

    examples = _build_examples(sample_df, max_postings)
    terms = np.sort(pc.unique(pc.list_flatten(examples["terms"])).to_numpy())
    groups_df = sample_df.select(
        "text", (2 * col("fold") + col("label")).alias("group")
    )
    doc_freqs = _count_doc_frequencies(
        groups_df.union(texts_df.select("text", lit(CORPUS_GROUP))), terms
    )
    release(sample_df)
    return _build_model(examples, terms, doc_freqs, neighbours, emphasis)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `evidence` columns, replacing any existing columns of those names.

    `evidence` lists the nearest examples with their label and cosine similarity, nearest first with
    ties broken by lower id. It is empty if the text is null, empty or shares no word with an example.
    Rows are scored independently, without truncation or deduplication. Empty input produces no rows.
    """
    sc = docs_df.sparkSession.sparkContext
    model_broadcast = sc.broadcast({**vars(model), "index": vars(model.index)})

    def score_batch(texts: pa.Array) -> tuple:
        index = BlockMaxIndex(**model_broadcast.value["index"])
        return _score_texts(
            texts, ToxicityModel(**{**model_broadcast.value, "index": index})
        )

    return with_text_columns(docs_df, text_col, SCORE_SCHEMA, score_batch)


def filter_toxic_docs(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the documents that score below `threshold`, with their original columns."""
    scored_df = score_toxicity(pack_rows(docs_df, text_col), model)
    return scored_df.filter(col("score") < threshold).select("row.*")


def _count_terms(texts: pa.Array) -> tuple:
    """Return the distinct term hashes and parallel arrays of text index, term index and count."""
    tokenized = TokenizedTexts(pc.utf8_lower(texts))
    terms = pa.array(tokenized.hashes.view(np.int64)).dictionary_encode()
    return terms.dictionary.to_numpy(), *count_pairs(
        tokenized.text_of, terms.indices.to_numpy()
    )


def _lookup_term_indices(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted `terms`, or `len(terms)` if it is missing."""
    order = np.argsort(hashes)
    indices = np.empty(len(hashes), np.int64)
    indices[order] = terms.searchsorted(hashes[order])
    return np.where(np.append(terms, 0)[indices] == hashes, indices, len(terms))


def _build_examples(sample_df: DataFrame, max_postings: int) -> pa.Table:
    """Collect the terms and counts of the texts that fit within `max_postings`, sorted by id."""

    def count_batch(texts: pa.Array) -> tuple:
        hashes, text_indices, hash_indices, counts = _count_terms(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        return lists(hashes[hash_indices], sizes), lists(counts, sizes)

    term_counts_df = with_text_columns(
        sample_df, "text", "terms array<bigint>, counts array<int>", count_batch
    )
    term_counts_df = term_counts_df.withColumn("turn", xxhash64("id", "text")).drop(
        "text"
    )
    term_counts_df = materialize(term_counts_df, "sample-terms")
    postings_per_label, selected_keys = [0, 0], []
    for sort_key, label, size in sorted(
        term_counts_df.select("turn", "label", F.size("terms")).collect()
    ):
        if postings_per_label[label] + size <= max_postings / 2:
            postings_per_label[label] += size
            selected_keys.append(sort_key)
    selected_df = sample_df.sparkSession.createDataFrame(
        pa.table({"turn": np.array(selected_keys, np.int64)})
    )
    examples = term_counts_df.join(
        broadcast(selected_df), "turn", "left_semi"
    ).toArrow()
    release(term_counts_df)
    return examples.sort_by("id")


def _count_doc_frequencies(groups_df: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Return a group-by-term document frequency matrix, with group sizes in the last column."""
    terms_broadcast = groups_df.sparkSession.sparkContext.broadcast(terms)
    shape = (CORPUS_GROUP + 1, len(terms) + 1)

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(shape, np.int64)
        for chunk in chunks:
            _update_doc_frequencies(
                counts, chunk["text"], chunk["group"].to_numpy(), terms_broadcast.value
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    cell_counts = map_partitions(
        groups_df, count_partition, "cell bigint, texts bigint"
    ).groupBy("cell")
    cell_counts = cell_counts.agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(shape)
    doc_freqs.flat[cell_counts["cell"].to_numpy()] = cell_counts["texts"].to_numpy()
    return doc_freqs


def _update_doc_frequencies(
    counts: np.ndarray, texts: pa.Array, group_ids: np.ndarray, terms: np.ndarray
) -> None:
    hashes, text_indices, hash_indices, _ = _count_terms(texts)
    term_indices = _lookup_term_indices(hashes, terms)[hash_indices]
    flat_indices = group_ids[text_indices] * counts.shape[1] + term_indices
    np.add.at(counts.reshape(-1), flat_indices[term_indices < len(terms)], 1)
    counts[:, -1] += np.bincount(group_ids, minlength=len(counts))


def _build_model(
    examples: pa.Table,
    terms: np.ndarray,
    doc_freqs: np.ndarray,
    neighbours: int,
    emphasis: float,
) -> ToxicityModel:
    ids, labels, folds = [examples[name].to_numpy() for name in ("id", "label", "fold")]
    example_indices = pc.list_parent_indices(
        examples["terms"].combine_chunks()
    ).to_numpy()
    hashes, counts = [
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "counts")
    ]
    term_indices = _lookup_term_indices(hashes, terms)
    fold_freqs = doc_freqs[:CORPUS_GROUP].reshape(NUM_FOLDS, 2, -1)
    idf = (
        np.log(
            (1 + doc_freqs[CORPUS_GROUP, -1])
            / (1 + np.append(doc_freqs[CORPUS_GROUP, :-1], 1))
        )
        + 1
    )

    def vectorize(example_mask: np.ndarray, weights: np.ndarray) -> SparseVectors:
        posting_mask = example_mask[example_indices]
        new_indices = np.cumsum(example_mask) - 1
        return _build_tfidf_vectors(
            new_indices[example_indices[posting_mask]],
            term_indices[posting_mask],
            counts[posting_mask],
            example_mask.sum(),
            weights,
        )

    votes = np.zeros((len(ids), 2))
    for fold in range(NUM_FOLDS):
        weights = idf * np.where(
            _is_toxic_term(fold_freqs.sum(axis=0) - fold_freqs[fold]), emphasis, 1
        )
        index = BlockMaxIndex.of(vectorize(folds != fold, weights), len(terms))
        nearest = index.search(vectorize(folds == fold, weights), neighbours)
        votes[folds == fold] = _sum_neighbour_votes(nearest, labels[folds != fold])

    # Reweight examples to account for sampled texts of the same label that exceeded `max_postings`.
    sample_weights = (
        fold_freqs[:, :, -1].sum(axis=0)[labels] / np.bincount(labels)[labels]
    )
    weights = idf * np.where(_is_toxic_term(fold_freqs.sum(axis=0)), emphasis, 1)
    index = BlockMaxIndex.of(
        vectorize(np.ones(len(ids), np.bool_), weights), len(terms)
    )
    coefficients = _fit_calibration(votes, labels, sample_weights)
    return ToxicityModel(terms, weights, ids, labels, index, neighbours, coefficients)


def _is_toxic_term(doc_freqs: np.ndarray) -> np.ndarray:
    """Flag terms associated with toxicity. Rows are clean and toxic; the last column is class size."""
    if not doc_freqs[:, -1].all():
        return np.zeros(doc_freqs.shape[1], np.bool_)
    base_rates = doc_freqs[:, -1:] / doc_freqs[:, -1].sum()
    term_totals = doc_freqs.sum(axis=0)
    log_ratios = np.log(
        np.maximum(doc_freqs, 1) / (np.maximum(term_totals, 1) * base_rates)
    )
    exceeds_min_lift = doc_freqs[1] > term_totals * (
        base_rates[1] + MIN_LIFT * base_rates[0]
    )
    return exceeds_min_lift & (
        2 * (doc_freqs * log_ratios).sum(axis=0) >= CHI_SQUARE_THRESHOLD
    )


def _build_tfidf_vectors(
    text_indices, term_indices, counts, num_texts: int, weights: np.ndarray
) -> SparseVectors:
    """Build sublinear TF-IDF vectors. Out-of-vocabulary terms are dropped after L2 normalization."""
    values = (1 + np.log(counts)) * weights[term_indices]
    values /= np.sqrt(np.bincount(text_indices, values**2, num_texts))[text_indices]
    in_vocab = term_indices < len(weights) - 1
    return SparseVectors(
        text_indices[in_vocab],
        term_indices[in_vocab],
        np.rint(values[in_vocab] / QUANTIZATION_STEP) * QUANTIZATION_STEP,
        num_texts,
    )


def _score_texts(texts: pa.Array, model: ToxicityModel) -> tuple:
    hashes, text_indices, hash_indices, counts = _count_terms(texts)
    term_indices = _lookup_term_indices(hashes, model.terms)[hash_indices]
    vectors = _build_tfidf_vectors(
        text_indices, term_indices, counts, len(texts), model.weights
    )
    nearest = model.index.search(vectors, model.neighbours)
    is_match = nearest.products > 0
    example_indices = nearest.vectors[is_match]
    cosines = np.minimum(nearest.products[is_match], 1)
    fields = [model.ids[example_indices], model.labels[example_indices], cosines]
    evidence = pa.StructArray.from_arrays(fields, ["id", "label", "cosine"])
    scores = _predict_probability(
        _sum_neighbour_votes(nearest, model.labels), model.curve
    )
    return scores, lists(evidence, is_match.sum(axis=1))


def _sum_neighbour_votes(nearest: TopKResult, labels: np.ndarray) -> np.ndarray:
    """Sum each text's cosine similarities separately over its toxic and clean neighbours."""
    is_toxic = np.append(labels, 0)[nearest.vectors]
    return np.column_stack(
        [(nearest.products * mask).sum(axis=1) for mask in (is_toxic, 1 - is_toxic)]
    )


def _build_features(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(votes), np.ones(len(votes))])


def _predict_probability(votes: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_build_features(votes) @ coefficients / 2)) / 2


def _fit_calibration(
    votes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps, regularized towards `PRIOR`."""
    features = _build_features(votes)
    coefficients = np.zeros(len(PRIOR))
    weighted_features = features.T * sample_weights
    for _ in range(100):
        probs = _predict_probability(votes, coefficients)
        gradient = weighted_features @ (labels - probs) + PRIOR_STRENGTH * (
            PRIOR - coefficients
        )
        neg_hessian = weighted_features * (
            probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(PRIOR))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
    return coefficients
