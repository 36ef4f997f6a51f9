"""Byte-pair encoding (BPE) as a finite-state transducer, plus a streaming decoder for its output.

A token sequence is the BPE output if and only if every adjacent pair, re-encoded in isolation,
yields the same pair. A nondeterministic transducer can therefore hypothesise token boundaries and
validate each against the previous token. The deterministic version tracks all hypotheses at once
and emits a token as soon as it is in their common prefix. States are built lazily. See Berglund
and van der Merwe, "Formalizing BPE Tokenization" (2023), on why the lookahead is bounded.
"""

from __future__ import annotations

import marshal
from collections.abc import Mapping
from itertools import chain
from os.path import commonprefix
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.batches import to_binary_array, to_byte_buffers, spread

Tokens = tuple[int, ...]
# The completed tokens of a hypothesis, and the bytes of its partial token.
Hypothesis = tuple[Tokens, bytes]

# The alphabet is the 256 byte values plus an end-of-piece marker. State ids are multiples of
# `SYMBOLS`, so state + symbol is a unique transition key.
START, END, SYMBOLS = 0, 256, 257
FREE = -1
NEIGHBOUR_CACHE_SIZE = 20_000
LOCKSTEP_BYTES, LOCKSTEP_PIECES = 32, 16_384

# UTF-8 sequence length by leading byte; 0 for a continuation byte.
UTF8_SEQUENCE_LENGTHS = bytes(
    [1] * 0x80 + [0] * 0x40 + [2] * 0x20 + [3] * 0x10 + [4] * 8 + [1] * 8
)


class Transducer:
    """Encode bytes as token ids. Each state represents the bytes consumed but not yet emitted.

    The transition cache is reset once it reaches `max_transitions`, which bounds memory without
    affecting the output. Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 400_000
    ) -> None:
        self.ranks = ranks
        self.max_transitions = max_transitions
        # The limit is checked between batches, so add headroom to keep the load factor below 0.5.
        max_entries = max_transitions + LOCKSTEP_PIECES * (LOCKSTEP_BYTES + 1)
        self.table_bits = (2 * max_entries).bit_length()
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:end] for token in ranks for end in range(1, len(token))}
        self.whole_tokens = pa.array(list(ranks), pa.binary())
        self.whole_ids = pa.array(
            [pack("<I", rank) for rank in ranks.values()], pa.binary()
        )
        self._reset()

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. A piece in the vocabulary maps directly to its id."""
        data, offsets = to_byte_buffers(pieces)
        lengths = np.diff(offsets)
        short_idx = np.flatnonzero(lengths <= LOCKSTEP_BYTES)
        is_long = lengths > LOCKSTEP_BYTES
        batches = np.split(
            short_idx, range(LOCKSTEP_PIECES, len(short_idx), LOCKSTEP_PIECES)
        )
        chunks = [
            self._run_together(data, offsets[batch], lengths[batch])
            for batch in batches
        ]
        chunks.append(
            pa.array(map(self._run, pieces.filter(is_long).to_pylist()), pa.binary())
        )
        encoded = pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )
        return pc.coalesce(
            self.whole_ids.take(pc.index_in(pieces, self.whole_tokens)), encoded
        )

    def _run(self, piece: bytes) -> bytes:
        state, output = START, bytearray()
        for byte in chain(piece, [END]):
            state, emission = self._step(self._make_room(state) + byte)
            output += self.emitted[emission]
        return bytes(output)

    def _run_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Encode a batch of pieces in lockstep, advancing each by one byte per vectorized step."""
        self._make_room(START)
        bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
        symbols = np.full(bounds[-1], END)
        symbols[spread(bounds[:-1], lengths)] = data[spread(starts, lengths)]
        emissions = np.empty(bounds[-1], np.int32)
        positions = bounds[:-1]
        states = np.full(len(starts), START)
        while len(positions):
            keys = states + symbols[positions]
            entries = self.table[self._first_row(keys)]
            misses = np.flatnonzero(entries[:, 0] != keys)
            missed_keys, inverse = np.unique(keys[misses], return_inverse=True)
            resolved = np.array(
                [(key, *self._step(key)) for key in missed_keys.tolist()], np.int32
            )
            entries[misses] = resolved.reshape(-1, 3)[inverse]
            emissions[positions] = entries[:, 2]
            is_active = symbols[positions] != END
            positions = positions[is_active] + 1
            states = entries[is_active, 1]
        ids, offsets = to_byte_buffers(
            pa.array(self.emitted, pa.binary()).take(emissions)
        )
        return to_binary_array(ids, offsets[bounds])

    def _reset(self) -> None:
        # Hypotheses per state, serialised because tuples would take five times the memory.
        self.guesses: list[bytes] = [marshal.dumps((((), b""),))]
        self.states: dict[Tokens, int] = {(): START}
        # Open-addressing hash table of (key, target, emission) for vectorized numpy lookups.
        self.table = np.full((1 << self.table_bits, 3), FREE, np.int32)
        self.cells, self.transitions = memoryview(self.table), 0
        self.emissions: dict[Tokens, int] = {}
        self.emitted: list[bytes] = []
        self.neighbours: dict[Tokens, bool] = {}

    def _make_room(self, state: int) -> int:
        """Reset the cache if it is full, preserving `state`, and return that state's current id."""
        if self.transitions < self.max_transitions:
            return state
        hypotheses = marshal.loads(self.guesses[state // SYMBOLS])
        self._reset()
        return self._state(hypotheses)

    def _first_row(self, keys):
        """Hash a key, or an array of keys, to its initial probe slot."""
        return (keys * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - self.table_bits)

    def _step(self, key: int) -> tuple[int, int]:
        """Return the target state and emission for a transition key, computing them on a miss."""
        cells, slot = self.cells, self._first_row(key)
        while cells[slot, 0] not in (key, FREE):
            slot = (slot + 1) % len(cells)
        if cells[slot, 0] == FREE:
            state, symbol = divmod(key, SYMBOLS)
            target, tokens = self._determinise(
                marshal.loads(self.guesses[state]), symbol
            )
            if tokens not in self.emissions:
                self.emissions[tokens] = len(self.emitted)
                self.emitted.append(pack(f"<{len(tokens)}I", *tokens))
            cells[slot, 0], cells[slot, 1], cells[slot, 2] = (
                key,
                target,
                self.emissions[tokens],
            )
            self.transitions += 1
        return cells[slot, 1], cells[slot, 2]

    def _determinise(
        self, hypotheses: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[int, Tokens]:
        """Advance all hypotheses by one symbol. Exactly one of them can complete a token there."""
        if symbol == END:
            return START, hypotheses[-1][0]
        extended = [(ids, partial + bytes((symbol,))) for ids, partial in hypotheses]
        options = [
            (*ids, self.ranks[partial])
            for ids, partial in extended
            if partial in self.ranks
        ]
        completed = next(
            (tokens for tokens in options[:-1] if self._fits(tokens[-2:])), options[-1]
        )
        viable = [hyp for hyp in extended if hyp[1] in self.prefixes] + [
            (completed, b"")
        ]
        prefix_len = len(commonprefix([ids for ids, _ in viable]))
        return (
            self._state(tuple((ids[prefix_len:], partial) for ids, partial in viable)),
            completed[:prefix_len],
        )

    def _state(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or create a state id, keyed by the last hypothesis since it has no partial token."""
        if hypotheses[-1][0] not in self.states:
            self.states[hypotheses[-1][0]] = len(self.guesses) * SYMBOLS
            self.guesses.append(marshal.dumps(hypotheses))
        return self.states[hypotheses[-1][0]]

    def _fits(self, tokens: Tokens) -> bool:
        """Check whether re-encoding the bytes of one or two tokens yields the same tokens."""
        if tokens not in self.neighbours:
            if len(self.neighbours) >= NEIGHBOUR_CACHE_SIZE:
                self.neighbours.clear()
            token_bytes = [self.spelling[token] for token in tokens]
            self.neighbours[tokens] = self._merge(b"".join(token_bytes)) == token_bytes
        return self.neighbours[tokens]

    def _merge(self, data: bytes) -> list[bytes]:
        """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        parts = [bytes((byte,)) for byte in data]
        get_rank = self.ranks.get
        no_merge = 1 << 62
        pair_ranks = [get_rank(data[i : i + 2], no_merge) for i in range(len(data) - 1)]
        while pair_ranks and (min_rank := min(pair_ranks)) != no_merge:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder for chunks that may end in the middle of a character.

    An incomplete trailing character is buffered. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self) -> None:
        self.pending = b""

    def feed(self, data: bytes) -> str:
        """Consume `data` and return the characters it completes."""
        data = self.pending + data
        # UTF-8 resynchronises at every leading byte, so the last three bytes determine the state.
        num_seen = num_missing = 0
        for byte in data[-3:]:
            if length := UTF8_SEQUENCE_LENGTHS[byte]:
                num_seen, num_missing = 1, length - 1
            elif num_missing:
                num_seen = num_seen + 1
                num_missing = num_missing - 1
        complete_len = len(data) - num_seen if num_missing else len(data)
        self.pending = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes at the end of the input and reset the decoder for reuse."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")
