import random
import sys
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, rows_of
from waybill.llm.line_dedup import LineDeduplicator, _find_common_line_blocks
from waybill.llm.patience import find_common_blocks
from waybill.llm.queries import deduplicated_lines

A, B, C, D = (generate_text(seed, 12) for seed in range(4))
SHORT_LINES = [f"item {i} of list" for i in range(5)]


def brute_force_duplicate_lines(texts: dict) -> dict:
    """Return each document's line numbers in blocks of 50+ characters seen in an earlier text."""
    seen, deleted_lines = set(), {}
    for doc_id in sorted(texts):
        lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(texts[doc_id].split("\n"))
        ]
        lines = [entry for entry in lines if entry[1]]
        blocks = [
            lines[start:end]
            for start in range(len(lines))
            for end in range(start + 1, min(start + 12, len(lines)) + 1)
        ]
        blocks = [
            (tuple(line for _, line in block), block[0][0], block[-1][0])
            for block in blocks
        ]
        blocks = [block for block in blocks if sum(map(len, block[0])) >= 50]
        duplicates = {
            line_no
            for content, first, last in blocks
            if content in seen
            for line_no in range(first, last + 1)
        }
        deleted_lines[doc_id] = sorted(duplicates)
        seen.update(content for content, _, _ in blocks)
    return deleted_lines


def test_patience_diff_anchors_on_unique_lines():
    assert find_common_blocks("xaxbx", "bxxax") == [(0, 2, 3)]
    assert find_common_blocks("abcde", "abXde") == [(0, 0, 2), (3, 3, 2)]
    assert (
        find_common_blocks("aaa", "aaaa") == [(0, 0, 3)]
        and find_common_blocks("", "a") == []
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_common_blocks_match_and_are_ordered(old, new):
    old_end = new_end = 0
    blocks = find_common_blocks(old, new)
    for old_start, new_start, length in blocks:
        assert old_start >= old_end and new_start >= new_end
        assert (
            old[old_start : old_start + length]
            == new[new_start : new_start + length]
            != ""
        )
        old_end = old_start + length
        new_end = new_start + length
    assert bool(blocks) == bool(set(old) & set(new))


@pytest.mark.parametrize("max_holders", [64, 1])
def test_removes_both_rare_and_frequent_duplicate_blocks(spark, max_holders):
    texts = {
        1: "\n".join([A, B, "Yes.", *SHORT_LINES, A]),
        2: "\n".join([C, f"  {A}\r", "", B, "Yes.", D]),
        3: "\n".join([B, "own", A, "more", A]),
        4: "\n".join(["Yes.", "own line", *SHORT_LINES[:2]]),
        5: "\n".join(["start", *SHORT_LINES, "", "end"]),
        6: "\n".join([C, "", D]),
    }
    rows_by_id = collect_by_id(
        LineDeduplicator(max_holders=max_holders).report(documents(spark, texts))
    )
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == {
        1: texts[1],
        2: f"{C}\n{D}",
        3: "own\nmore",
        4: texts[4],
        5: "start\n\nend",
        6: "",
    }
    assert rows_by_id[2]["deleted_lines"] == [1, 2, 3, 4]


@pytest.mark.parametrize("max_holders", [1, 64, sys.maxsize])
def test_short_line_dedup_matches_brute_force_for_any_max_holders(spark, max_holders):
    rng, doc_groups = random.Random(0), []
    for _ in range(150):
        lines = [letter * rng.choice([8, 17, 30, 50]) for letter in "abcde"]
        doc_groups.append([rng.choices(lines, k=rng.randrange(14)) for _ in range(5)])
    # These three lines only form a block when adjacent, which happens at the end of the first text.
    a, b, c = (letter * 17 for letter in "abc")
    for num_copies in (63, 64):
        first_doc = [a, "x1", b, "x2", c, "x3", a, b, c]
        doc_groups.append(
            [first_doc, *[[a, b, c, f"own {i}"] for i in range(num_copies)]]
        )
    texts = [
        "\n".join(f"{group_id:03} {line}" for line in lines)
        for group_id, group in enumerate(doc_groups)
        for lines in group
    ]
    rows_by_id = collect_by_id(
        LineDeduplicator(max_holders=max_holders).report(documents(spark, texts))
    )
    deleted_lines = {doc_id: row["deleted_lines"] for doc_id, row in rows_by_id.items()}
    assert deleted_lines == brute_force_duplicate_lines(dict(enumerate(texts)))


@pytest.mark.parametrize("order", [range(50_000)[::-1], sorted(2 * [*range(25_000)])])
def test_aligns_reversed_and_duplicated_lines_within_time_limit(order):
    start_time = time.process_time()
    blocks = list(
        _find_common_line_blocks(
            [[pos, pos, source_pos, source_pos] for pos, source_pos in enumerate(order)]
        )
    )
    assert sum(last - first + 1 for first, last in blocks) == len(order)
    assert time.process_time() - start_time < 30


def test_drops_near_duplicate_but_keeps_partially_overlapping_document(spark):
    lines = [generate_text(seed, 60) for seed in range(30)]
    edited_lines = [
        f"{line} again" if i % 2 else line for i, line in enumerate(lines[:20])
    ]
    texts = [
        "\n".join(doc_lines) for doc_lines in (lines[:20], edited_lines, lines[6:26])
    ]
    result_df = LineDeduplicator().apply(
        documents(spark, [*texts, None], True), copy_percent=75
    )
    unique_text = "\n".join(lines[20:26])
    assert rows_of(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, unique_text),
        (3, None),
    ]


def test_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 12) for seed in range(10, 5_000))
    rows = [
        (1, None),
        (2, ""),
        (3, A),
        (3, A),
        (None, A),
        (4, f"{A}\n{B}"),
        (4, f"{A}\n{B}"),
    ]
    docs = documents(
        spark,
        [*rows, (5, A), (6, " \n"), (7, long_text), (8, f"{long_text}\nend")],
        True,
    )
    result_df = LineDeduplicator().apply(docs, drop_emptied=True)
    expected = [
        (2, ""),
        (3, A),
        (3, A),
        (4, B),
        (4, B),
        (6, " \n"),
        (7, long_text),
        (8, "end"),
    ]
    assert rows_of(result_df, "doc_id", "text") == [*expected, (1, None), (None, A)]
    assert result_df.columns == docs.columns and preserves_extra_columns(result_df)


def test_empty_input(spark):
    assert LineDeduplicator().apply(documents(spark, [])).collect() == []


def test_deduplicated_lines_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows("documents")}
    rows_by_id = collect_by_id(deduplicated_lines(spark, data_dir("sf0.01")))
    assert {
        doc_id: row["deleted_lines"] for doc_id, row in rows_by_id.items()
    } == brute_force_duplicate_lines(texts)
