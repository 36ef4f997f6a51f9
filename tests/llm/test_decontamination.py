import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import udf

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, create_df
from waybill.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from waybill.llm.queries import benchmark_contamination

LONG = generate_text(1, 14)
OTHER = generate_text(2, 10)
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, LONG),
    (9, LONG),
    (3, "Two, words"),
    (4, None),
    (5, "?!"),
    (None, OTHER),
]
TEXTS = [
    None,
    "",
    f"é😀 {LONG.upper()}. End",
    " ".join(LONG.split()[:9]),
    "two\nWORDS two words; two swords",
    f"{generate_text(3, 50_000)} {OTHER} {LONG}",
    "two",
    "words",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(texts: dict, items: list) -> dict:
    def split_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index, results = defaultdict(set), {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + n])):
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_matches_are_exact_despite_filter_false_positives(spark, filter_bytes):
    docs = documents(spark, TEXTS, clashing=True)
    rows_by_id = collect_by_id(
        find_contamination(docs, benchmark(spark), filter_bytes=filter_bytes)
    )
    summary = {
        doc_id: (row["n_words"], row["n_hit"], row["items"])
        for doc_id, row in rows_by_id.items()
    }
    assert summary == brute_force_contamination(dict(enumerate(TEXTS)), BENCHMARK_ITEMS)
    assert rows_by_id[2]["items"] == ["10", "9"]
    assert rows_by_id[2]["spans"] == [
        dict(first_word=1, end_word=15, start=3, end=3 + len(LONG))
    ]


def test_texts_are_scanned_once_and_not_materialized_with_large_benchmark(spark):
    scan_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_scans(text):
        scan_count.add(1)
        return text

    items = [(i, generate_text(i, 30)) for i in range(2_000)]
    docs = documents(spark, TEXTS).withColumn(
        "text", count_scans.asNondeterministic()("text")
    )
    result_df = find_contamination(docs, benchmark(spark, items), filter_bytes=1 << 16)
    summary = {
        row.doc_id: (row.n_words, row.n_hit, row["items"])
        for row in result_df.collect()
    }
    assert summary == brute_force_contamination(
        dict(enumerate(TEXTS)), items
    ) and scan_count.value == len(TEXTS)
    assert (
        "text"
        not in spark.read.parquet(*result_df.inputFiles(), mergeSchema=True).columns
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, [*enumerate(TEXTS), (6, "two")], clashing=True)
    redacted_df = cut_contamination(docs, benchmark(spark))
    texts = dict(redacted_df.select("doc_id", "text").collect())
    assert [texts[doc_id] for doc_id in range(5)] == [
        None,
        "",
        "é😀 . End",
        TEXTS[3],
        "; two swords",
    ]
    filtered_df = drop_contaminated(docs, benchmark(spark))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 3, 6, 6, 7]
    assert (
        redacted_df.columns == filtered_df.columns == docs.columns
        and preserves_extra_columns(redacted_df)
        and preserves_extra_columns(filtered_df)
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, TEXTS), benchmark(spark, [])
    ).count() == len(TEXTS)


def test_benchmark_contamination_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows("documents")}
    expected = brute_force_contamination(
        texts, [tuple(row.values()) for row in read_table_rows("benchmark")]
    )
    actual = collect_by_id(benchmark_contamination(spark, data_dir("sf0.01")))
    assert actual.keys() == expected.keys() and any(
        row["contaminated"] for row in actual.values()
    )
    for doc_id, (n_words, n_hit, item_ids) in expected.items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
