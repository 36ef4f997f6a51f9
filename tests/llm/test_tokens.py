import hashlib
import itertools
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, create_df
from waybill.llm.batches import to_byte_buffers
from waybill.llm.pieces import SPLIT_PATTERN, get_character_classes, find_piece_starts
from waybill.llm.queries import load_default_ranks, token_digests
from waybill.llm.tokens import (
    decode,
    decode_stream,
    encode,
    read_ranks,
    encode_and_decode,
)
from waybill.llm.transducer import Transducer, Utf8StreamDecoder

RANKS = load_default_ranks()
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [*" \n\t\r'sStrevlmd1.!é日😀½  \u0085\x1ć", "'ll", "  ", " the"]
PARTIAL_UTF8_SEQUENCES = [b"\xe2\x82", b"\xac", b"\xf0\x9f", b"\x98"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a" * 70_000,
    "<|endoftext|>",
    "it's  we'll\n\n'd 1½ 日本語😀 ",
    "same",
    "same",
]


def encoder(ranks=RANKS, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def run(transducer: Transducer, pieces: list[bytes]) -> list[list[int]]:
    packed_ids = transducer.encode(pa.array(pieces, pa.binary())).to_pylist()
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids]


@pytest.fixture(scope="module")
def machines():
    return Transducer(RANKS), get_character_classes(), encoder()


@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=5)
)
@settings(deadline=None, max_examples=400)
def test_pretokenizer_and_transducer_match_tiktoken(machines, texts):
    transducer, char_classes, reference_encode = machines
    data, offsets = to_byte_buffers(pa.array(texts, pa.string()))
    boundaries = find_piece_starts(data, offsets, char_classes)
    pieces = [
        data[start:end].tobytes() for start, end in itertools.pairwise(boundaries)
    ]
    assert set(offsets) <= set(boundaries)
    assert sum(run(transducer, pieces), []) == sum(map(reference_encode, texts), [])


@pytest.mark.parametrize("seed", range(6))
def test_matches_tiktoken_with_random_ranks_and_small_transition_cache(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(chars)
        for size in (2, 3, 4, 5)
        for chars in itertools.product(b"ab", repeat=size)
    ]
    ranks = {**BYTE_RANKS, **dict(zip(rng.sample(tokens, 25), itertools.count(256)))}
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 33), 50, 60]]
    actual = run(
        Transducer(ranks, max_transitions=40), [text.encode() for text in texts]
    )
    assert actual == list(map(encoder(ranks, "[ab]+"), texts))


def test_lookahead_stays_bounded_in_a_long_piece():
    transducer = Transducer(RANKS)
    run(transducer, [b"ab" * 5_000, generate_text(0, 2_000).replace(" ", "").encode()])
    assert max(map(len, transducer.states)) < 10


@given(st.lists(st.binary(max_size=5) | st.sampled_from(PARTIAL_UTF8_SEQUENCES)))
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_buffers_multibyte_character_until_complete():
    assert list(decode_stream("é😀".encode(), BYTE_RANKS)) == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "",
    ]


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000) + "é" * 40_000]
    result_df = decode(encode(documents(spark, texts, clashing=True), RANKS), RANKS)
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        assert (rows_by_id[doc_id]["token_ids"], rows_by_id[doc_id]["decoded"]) == (
            encoder()(text or ""),
            text or "",
        )
    assert all(row["score"] == row["a.b"] == "kept" for row in rows_by_id.values())


def test_invalid_ids_decode_to_replacement_characters(spark):
    rows = [(0, None), (1, [65, None, -1, 256, 10**6]), (2, [0xC3])]
    decoded_df = decode(
        create_df(spark, rows, "doc_id int, token_ids array<int>"), BYTE_RANKS
    )
    assert [row.decoded for row in decoded_df.sort("doc_id").collect()] == [
        "",
        "A" + "�" * 4,
        "�",
    ]


def test_output_columns_overwrite_existing_columns(spark):
    docs = documents(spark, ["a"], clashing=True).selectExpr(
        "*", "1 AS TOKEN_IDS", "2 AS decoded"
    )
    result_df = encode_and_decode(docs, BYTE_RANKS)
    assert result_df.select("token_ids", "decoded").first() == (
        [97],
        "a",
    ) and preserves_extra_columns(result_df)
    assert encode_and_decode(docs.limit(0), BYTE_RANKS).isEmpty()


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(tmp_path / "ranks")


def test_token_digests_query_matches_tiktoken(spark):
    rows_by_id = collect_by_id(token_digests(spark, data_dir("sf0.001")))
    reference_encode = encoder()
    for row in read_table_rows("documents", "sf0.001"):
        ids = reference_encode(row["text"])
        assert rows_by_id.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
    assert not rows_by_id
