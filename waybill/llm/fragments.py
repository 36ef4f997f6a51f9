"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct fragment.

A fragment is roughly one word. Texts are split only where the GPT-2 pattern splits regardless of
context, so concatenating the fragments' token ids gives the token ids of the full text.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.batches import to_binary_array, lists, to_byte_buffers
from waybill.llm.words import hash_spans

# Lookup tables for `bytes.translate`. Split between two bytes whose flags share a bit: a visible
# character followed by a space or line feed, or a letter followed by a period or comma.
FRAGMENT_END_FLAGS = bytes(
    (byte > 0x20) | (byte < 0x80 and chr(byte).isalpha()) << 1 for byte in range(256)
)
FRAGMENT_START_FLAGS = bytes(
    (byte in b" \n") | (byte in b".,") << 1 for byte in range(256)
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
SPACE_LEAD_BYTE_FLAGS = bytes(byte in b"\xc2\xe1\xe2\xe3" for byte in range(256))
FRAGMENTS_PER_INPUT, INPUTS_PER_CALL = 32, 256
MAX_REMEMBERED_BYTES = 32 << 20


def read_tokenizer(path: str) -> str:
    """Read a local `tokenizers` file and validate that it encodes fragments like full texts."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    may_span_fragments = any(
        re.search(r"[\s.,]|[^ -~]", token["content"])
        or token["lstrip"]
        or token["rstrip"]
        for token in config["added_tokens"]
    )
    has_transforms = any(map(config.get, ("normalizer", "truncation", "padding")))
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_plain_split
        or may_span_fragments
        or has_transforms
    ):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    return tokenizer_json


def split_into_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all fragments in order, and each text's first fragment index plus an end offset."""
    data, offsets = to_byte_buffers(texts)
    raw = data.tobytes()
    end_flags, start_flags = [
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (FRAGMENT_END_FLAGS, FRAGMENT_START_FLAGS)
    ]
    is_boundary = np.zeros(len(data) + 3, np.bool_)
    is_boundary[1 : len(data)] = end_flags[:-1] & start_flags[1:]
    space_lead_idx = np.flatnonzero(
        np.frombuffer(raw.translate(SPACE_LEAD_BYTE_FLAGS), np.bool_)
    )
    is_boundary[space_lead_idx + 2] = is_boundary[space_lead_idx + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


class FragmentEncoder:
    """Encode fragments using a size-bounded cache of token ids.

    Entries are never evicted, since frequent fragments tend to be seen first.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.fragments = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.hashes = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int32)

    def encode(self, unique_fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of each fragment."""
        data, offsets = to_byte_buffers(unique_fragments)
        hashes = hash_spans(data.tobytes(), offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        insert_at = self.hashes.searchsorted(hashes[order])
        cache_idx = np.zeros(len(hashes), np.int32)
        is_miss = np.ones(len(hashes), np.bool_)
        if len(self.hashes):
            cache_idx[order] = self.places.take(insert_at, mode="clip")
            is_mismatch = pc.not_equal(self.fragments.take(cache_idx), unique_fragments)
            is_miss = is_mismatch.to_numpy(zero_copy_only=False)[order]

        miss_idx = order[is_miss]
        insert_at = insert_at[is_miss]
        cache_idx[miss_idx] = len(self.ids) + np.arange(len(miss_idx))
        uncached = unique_fragments.take(miss_idx)
        ids = pa.concat_arrays([self.ids, self._tokenize(uncached)])
        if ids.nbytes + self.fragments.nbytes + uncached.nbytes <= MAX_REMEMBERED_BYTES:
            self.fragments, self.ids = pa.concat_arrays([self.fragments, uncached]), ids
            self.hashes = np.insert(self.hashes, insert_at, hashes[miss_idx])
            self.places = np.insert(self.places, insert_at, cache_idx[miss_idx])
        return ids.take(cache_idx)

    def _tokenize(self, fragments: pa.Array) -> pa.ListArray:
        id_batches = [np.empty(0, np.int32)]
        step = FRAGMENTS_PER_INPUT
        for start in range(0, len(fragments), step * INPUTS_PER_CALL):
            texts = (
                fragments[start : start + step * INPUTS_PER_CALL]
                .cast(pa.string())
                .to_pylist()
            )
            inputs = [texts[i : i + step] for i in range(0, len(texts), step)]
            encodings = self.tokenizer.encode_batch_fast(
                inputs, True, add_special_tokens=False
            )
            id_batches.append(
                np.array([token for enc in encodings for token in enc.ids], np.int32)
            )
        ids = np.concatenate(id_batches)
        offsets = (
            self.token_bytes[ids]
            .cumsum()
            .searchsorted(to_byte_buffers(fragments)[1], "right")
        )
        return lists(ids, np.diff(offsets))
