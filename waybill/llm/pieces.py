"""Pre-tokenize texts into the pieces that GPT-2 style vocabularies encode separately.

The boundaries match `SPLIT_PATTERN`, but are computed for a whole batch of texts from the
character class of each byte.
"""

from __future__ import annotations

import sys

import numpy as np
import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def get_character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def find_piece_starts(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each piece of the UTF-8 texts in `data`, then the end offset."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    byte_classes = _classify_bytes(padded, char_classes)[: len(data)]
    is_text_start = np.zeros(len(padded), np.bool_)
    is_text_start[offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]

    # The last whitespace character before other text is its own piece, except that an ASCII space
    # is merged into the following piece.
    is_space = byte_classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(data)]
    )
    is_piece_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    for _ in range(2):
        last_spaces -= (data[last_spaces] & 0xC0) == 0x80
    is_piece_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[: len(data)])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, byte in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + shift] == byte) & ~is_text_start[matches + shift]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_piece_start)


def _classify_bytes(padded: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    byte_classes = char_classes.take(padded)
    lead_idx = np.flatnonzero(padded >= 0xC0)
    lengths = (
        2 + (padded[lead_idx] >= 0xE0).astype(np.int64) + (padded[lead_idx] >= 0xF0)
    )
    code_points = padded[lead_idx] & (0x7F >> lengths)
    for shift in range(1, 4):
        code_points = np.where(
            lengths > shift,
            code_points << 6 | padded[lead_idx + shift] & 0x3F,
            code_points,
        )
    multibyte_classes = char_classes.take(code_points, mode="clip")
    for shift in range(4):
        byte_classes[lead_idx[lengths > shift] + shift] = multibyte_classes[
            lengths > shift
        ]
    return byte_classes
