"""Byte-level BPE encoding and decoding of text columns, without a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from waybill.llm.batches import (
    to_binary_array,
    column,
    lists,
    to_byte_buffers,
    with_computed_columns,
    with_text_columns,
)
from waybill.llm.pieces import get_character_classes, find_piece_starts
from waybill.llm.transducer import Transducer, Utf8StreamDecoder

DECODED_BLOCK_BYTES = 1 << 16
REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local `.tiktoken` file, where each line holds a base64 token and its rank (token id)."""
    fields = Path(path).read_bytes().split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes((byte,)) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary: it lacks single bytes")
    return ranks


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Tokenize `text_col` into a `token_ids` column, replacing any existing column of that name.

    Null or empty text produces no tokens. Special tokens are treated as ordinary text. Rows are
    encoded independently, without truncation or deduplication. Empty input produces no rows.
    """
    get_codec = _broadcast_codec(docs_df, ranks)
    output_schema = "token_ids array<int>"
    return with_text_columns(
        docs_df,
        text_col,
        output_schema,
        lambda texts: [_unpack_token_ids(get_codec().encode(texts))],
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, replacing any existing column of that name.

    A null array is treated as empty. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """
    get_codec = _broadcast_codec(df, ranks)
    token_ids = coalesce(
        column(ids_col).cast("array<bigint>"), array().cast("array<bigint>")
    )

    def decode_batch(tokens: pa.Array) -> list:
        offsets = np.append(0, tokens.value_lengths().to_numpy()).cumsum()
        return [get_codec().decode(tokens.flatten().fill_null(-1).to_numpy(), offsets)]

    return with_computed_columns(df, [token_ids], "decoded string", decode_batch)


def encode_and_decode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run `encode` and `decode` in a single pass, adding `token_ids` and `decoded` columns.

    If `packed` is true, `token_ids` is a binary value of little-endian unsigned 32-bit integers.
    """
    get_codec = _broadcast_codec(docs_df, ranks)

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids = get_codec().encode(texts)
        data, offsets = to_byte_buffers(ids)
        return ids if packed else _unpack_token_ids(ids), get_codec().decode(
            data.view("<u4"), offsets // 4
        )

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_text_columns(docs_df, text_col, output_schema, round_trip_batch)


def decode_stream(ids: Iterable[int], ranks: Mapping[bytes, int]) -> Iterator[str]:
    """Decode incrementally: yield the characters each token completes, then flush the decoder."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    decoder = Utf8StreamDecoder()
    for token_id in ids:
        yield decoder.feed(id_to_token.get(token_id, REPLACEMENT_CHAR_BYTES))
    yield decoder.finish()


class _Codec:
    """Batch BPE encoder and decoder for a single vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.transducer = Transducer(ranks)
        self.classes = get_character_classes()
        id_to_token = self.transducer.spelling
        self.vocabulary = pa.array(
            [
                id_to_token.get(token_id, REPLACEMENT_CHAR_BYTES)
                for token_id in range(max(id_to_token) + 2)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Each distinct piece is encoded only once."""
        data, offsets = to_byte_buffers(texts)
        piece_offsets = find_piece_starts(data, offsets, self.classes)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffers(
            self.transducer.encode(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(piece_offsets, offsets)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of `ids`, as delimited by `offsets`, into a string."""
        unknown_id = len(self.vocabulary) - 1
        vocab_indices = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = to_byte_buffers(self.vocabulary.take(vocab_indices))
        data, byte_offsets, decoder, texts = (
            data.tobytes(),
            byte_offsets[offsets].tolist(),
            Utf8StreamDecoder(),
            [],
        )
        for start, end in zip(byte_offsets, byte_offsets[1:]):
            block_starts = range(start, end, DECODED_BLOCK_BYTES)
            parts = [
                decoder.feed(data[pos : min(pos + DECODED_BLOCK_BYTES, end)])
                for pos in block_starts
            ]
            texts.append("".join(parts) + decoder.finish())
        return texts


def _broadcast_codec(df: DataFrame, ranks: Mapping[bytes, int]) -> Callable[[], _Codec]:
    """Return a getter for the worker's codec, cached in the broadcast so tasks reuse its states."""
    codec_broadcast = df.sparkSession.sparkContext.broadcast({"ranks": dict(ranks)})

    def get_codec() -> _Codec:
        if "codec" not in codec_broadcast.value:
            codec_broadcast.value["codec"] = _Codec(codec_broadcast.value["ranks"])
        return codec_broadcast.value["codec"]

    return get_codec


def _unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(packed_ids)
    return lists(data.view("<i4"), np.diff(offsets) // 4)
