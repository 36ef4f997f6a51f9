import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import data_dir
from waybill.llm import fragments
from waybill.llm.fragments import FragmentEncoder, split_into_fragments, read_tokenizer
from waybill.llm.packing import TERM_BUCKETS, RetrievalPacking
from waybill.llm.queries import TOKENIZER, packed_pieces
from waybill.llm.words import TokenizedTexts

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r.,'sdAé7ß日😀\xa0\x85 　\x1f\x7f",
    "re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return FragmentEncoder(read_tokenizer(TOKENIZER_PATH))


def ids_of(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def encode_by_fragments(encoder: FragmentEncoder, texts: list[str]) -> list[list[int]]:
    fragment_array, offsets = split_into_fragments(pa.array(texts, pa.string()))
    ids = encoder.encode(fragment_array.dictionary).take(fragment_array.indices)
    return [
        [*ids[start:end].flatten().to_pylist(), 1]
        for start, end in zip(offsets, offsets[1:])
    ]


def collect_sequences(pieces_df) -> list[list[dict]]:
    """Return the ordered pieces of each sequence, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in (
        pieces_df.orderBy("sequence_id", "offset").limit(10**6).toArrow().to_pylist()
    ):
        sequence = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(previous["length"] for previous in sequence)
        sequence.append(piece)
    return list(sequences.values())


def brute_force_packing(texts: list[str], window: int) -> list[list[tuple]]:
    term_freqs = [
        Counter(TokenizedTexts(pa.array([text])).hashes.tolist()) for text in texts
    ]
    bucket_counts = Counter(
        bucket for tf in term_freqs for bucket in {term % TERM_BUCKETS for term in tf}
    )
    doc_freq = {
        term: bucket_counts[term % TERM_BUCKETS] for tf in term_freqs for term in tf
    }
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def bm25_score(seed_id: int, doc_id: int) -> int:
        tf = term_freqs[doc_id]
        norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            term: math.log((len(texts) + 1) / (doc_freq[term] + 0.5))
            for term in term_freqs[seed_id]
        }
        return sum(
            round(2200 * idf[term] * tf[term] / (tf[term] + norm)) for term in idf
        )

    remaining, sequences, doc_id = (
        dict(enumerate(map(len, map(ids_of, texts)))),
        [],
        None,
    )
    while remaining:
        seed_id, capacity = doc_id if doc_id in remaining else min(remaining), window
        ranked = sorted(
            remaining.keys() - {seed_id},
            key=lambda other: (-bm25_score(seed_id, other), other),
        )
        sequences.append([])
        for doc_id in (seed_id, *ranked):
            length = min(remaining[doc_id], capacity)
            sequences[-1].append(
                (
                    doc_id,
                    length,
                    seed_id,
                    None if doc_id == seed_id else bm25_score(seed_id, doc_id),
                )
            )
            remaining[doc_id], capacity = remaining[doc_id] - length, capacity - length
            if not remaining[doc_id]:
                del remaining[doc_id]
            if not capacity:
                break
    return sequences


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_fragment_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_by_fragments(encoder, texts) == list(map(ids_of, texts))


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(fragments, "MAX_REMEMBERED_BYTES", 0)
    cache_size = len(encoder.hashes)
    text = generate_text(1, 20_000, 50_000)
    assert (
        encode_by_fragments(encoder, [text]) == [ids_of(text)]
        and len(encoder.hashes) == cache_size
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no plain byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_fills_windows_with_top_scoring_unused_neighbours(spark):
    texts = [generate_text(i % 50, 1 + i % 50 * 3, 900) for i in range(60)] + [
        "",
        "alone",
    ]
    sequences = collect_sequences(
        RetrievalPacking(TOKENIZER_PATH, window=256).pieces(documents(spark, texts))
    )

    def to_tuple(piece: dict) -> tuple:
        score = None if piece["score"] is None else round(1000 * piece["score"])
        return piece["doc_id"], piece["length"], piece["seed_id"], score

    assert [
        list(map(to_tuple, sequence)) for sequence in sequences
    ] == brute_force_packing(texts, 256)


def test_packs_edge_case_rows_across_multiple_shards(spark):
    texts = {
        0: None,
        1: "",
        2: generate_text(1, 50_000),
        3: "Same.",
        4: "Same.",
        None: "é😀<|endoftext|>",
    }
    docs = documents(spark, [*texts.items(), (3, "Same.")], clashing=True)
    packing = RetrievalPacking(TOKENIZER_PATH, window=100, shard_bytes=60_000)
    unpacked_ids = defaultdict(list)
    for row in sorted(packing.sequences(docs, pad_id=7).collect()):
        ids = iter(row.token_ids)
        for doc_id, length in zip(row.doc_ids, row.lengths, strict=True):
            unpacked_ids[doc_id] += [next(ids) for _ in range(length)]
        assert len(row.token_ids) == 100 and set(ids) <= {7}
    assert unpacked_ids == {doc_id: ids_of(text) for doc_id, text in texts.items()}


def test_packed_pieces_query_covers_every_token(spark):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in read_table_rows("documents")
    }
    sequences = collect_sequences(packed_pieces(spark, data_dir("sf0.01")))
    packed_counts = Counter()
    for piece in (piece for sequence in sequences for piece in sequence):
        token_ids, start = ids_by_doc[piece["doc_id"]], packed_counts[piece["doc_id"]]
        piece_token_ids = np.array(token_ids[start : start + piece["length"]], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(piece_token_ids.tobytes())
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    *full_lengths, last_length = [
        sum(piece["length"] for piece in sequence) for sequence in sequences
    ]
    assert set(full_lengths) == {2048} and last_length <= 2048


def test_distributes_shards_evenly_across_partitions_in_one_shuffle(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    pieces = RetrievalPacking(TOKENIZER_PATH, shard_bytes=55_000).pieces(docs)
    assert pieces._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    partition_shards_df = pieces.selectExpr(
        "spark_partition_id()", "shiftright(sequence_id, 32)"
    )
    assert set(partition_shards_df.collect()) == {(i, i) for i in range(4)}
