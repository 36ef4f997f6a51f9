import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from waybill.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*"aB1 .\né\0", "x" * 9, "y" * 33])).map("".join)
)
PATTERNS = {
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    NON_SPACE: rb"[^\x20\x09-\x0D]+",
}


@given(TEXTS_STRATEGY, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, alphabet, width):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
    words_per_text = [
        re.findall(PATTERNS[alphabet], text.encode().lower()) for text in texts
    ]
    assert tokenized.counts.tolist() == list(map(len, words_per_text))

    expected = [
        words[i : i + width]
        for words in words_per_text
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    starts, hashes = tokenized.windows(width)
    widths = np.array(list(map(len, expected)), np.int64)
    assert tokenized.phrases(starts, widths).to_pylist() == list(
        map(b" ".join, expected)
    )
    ngrams = list(map(tuple, expected))
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))
