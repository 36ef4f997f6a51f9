"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
import time

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, create_df
from waybill.llm.personal_data import PiiDetector
from waybill.llm.queries import personal_data_spans

CARD = "4111 1111 1111 1111"
BAD_CARD = "4111 1111 1111 1112"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def places(row: dict, is_base: bool) -> list[tuple]:
    spans = [span for span in row["spans"] if span["base"] == is_base]
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def get_discovered_identifiers(rows_by_id: dict) -> set[tuple]:
    spans = [span for row in rows_by_id.values() for span in row["spans"]]
    return {(span["kind"], span["value"]) for span in spans if not span["base"]}


def test_base_spans_match_reference_regexes(spark):
    parts = [
        *"a_.@-+ 😀(\n0",
        "b.c",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "+1 555",
        "0100",
        CARD,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3_000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        BAD_CARD,
        "1" * 50_000,
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += [
        f"{generate_text(1, 50_000)} é😀 {CARD}",
        "0.00.000.0255 1.2.3.4.5.6.7.8 9.9.9.300",
    ]
    rows_by_id = collect_by_id(PiiDetector().find(documents(spark, texts)))
    assert [places(rows_by_id[i], True) for i in range(len(texts))] == list(
        map(brute_force, texts)
    )


def test_iteratively_discovers_identifiers_from_seed_contexts(spark):
    texts = [f"Please ring me on +1 202 555 01{i:02} today" for i in range(90)]
    texts += [
        f"ring me on 555-01{i:02} soon. Fax line 555-01{i:02} too" for i in range(12)
    ]
    texts += ["The fax line 020 7946 0000 works", f"ring me on {BAD_CARD}"]
    texts += [f"Invoice number 2024-{i:05} is due" for i in range(30)]
    docs = documents(spark, texts)
    first_pass = {("phone", f"555-01{i:02}") for i in range(12)}
    assert (
        get_discovered_identifiers(
            collect_by_id(PiiDetector(iterations=1, min_confidence=0.6).find(docs))
        )
        == first_pass
    )
    discovered = get_discovered_identifiers(
        collect_by_id(PiiDetector(min_confidence=0.6).find(docs))
    )
    assert discovered == first_pass | {("phone", "020 7946 0000")}


def test_query_discovers_span_and_handles_long_digit_run(spark, tmp_path):
    texts = [
        "Ring me on 555-0199 2nd floor",
        "1 " * 500_000 + "1px, a@b.org",
        "me on 12 345px",
    ]
    texts += [f"Please ring me on +1 202 555 01{i:02} today" for i in range(40)]
    texts += [f"Invoice number 2024-{i:05} is due" for i in range(30)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    start_time = time.monotonic()
    rows_by_id = collect_by_id(personal_data_spans(spark, str(tmp_path)))
    assert [rows_by_id[i]["spans"] for i in range(3)] == [
        "phone:11:19",
        "email:1000005:1000012",
        "",
    ]
    assert rows_by_id[0]["n_phone"] == 0 and time.monotonic() - start_time < 180


def test_ignores_common_word_contexts_even_when_one_kind_dominates(spark):
    values = [f"user{i}@example.org" if i % 11 else f"build-{i}x" for i in range(400)]
    texts = [f"{('the', 'and', 'of')[i % 3]} {value}" for i, value in enumerate(values)]
    assert (
        get_discovered_identifiers(
            collect_by_id(PiiDetector().find(documents(spark, texts)))
        )
        == set()
    )


def test_learns_new_kind_from_custom_seeds(spark):
    docs = documents(spark, [f"Your patient code is PX{i:05}." for i in range(12)])
    seed_rows = [("patient", f"PX{i:05}") for i in range(10)]
    seeds_df = create_df(spark, seed_rows, "kind string, value string")
    discovered = get_discovered_identifiers(
        collect_by_id(PiiDetector().find(docs, seeds_df))
    )
    assert discovered == {("patient", f"PX{i:05}") for i in range(12)}


def test_tie_resolves_to_last_kind_in_sort_order(spark):
    seeds_df = create_df(
        spark, [("badge", "PX0001"), ("patient", "PX0001")], "kind string, value string"
    )
    spans_df = PiiDetector().find(documents(spark, ["Code PX0001."]), seeds_df)
    assert get_discovered_identifiers(collect_by_id(spans_df)) == {
        ("patient", "PX0001")
    }


def test_redacts_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "a@b.org é 1.2.3.4!"), (3, "a@b.org é 1.2.3.4!")]
    docs = documents(
        spark, [*rows, (None, f"{CARD}."), (4, "x@1.2.3.4 y")], clashing=True
    )
    redacted_df = PiiDetector().redact(docs)
    texts = [row.text for row in redacted_df.sort("doc_id").collect()]
    assert texts == [
        "[card].",
        None,
        "",
        "[email] é [ip]!",
        "[email] é [ip]!",
        "[email] y",
    ]
    assert redacted_df.columns == docs.columns and preserves_extra_columns(redacted_df)


def test_empty_input_returns_no_rows(spark):
    assert PiiDetector().find(documents(spark, [])).collect() == []


def test_personal_data_spans_query_matches_brute_force(spark):
    rows_by_id = collect_by_id(personal_data_spans(spark, data_dir("sf0.01")))
    for row in read_table_rows("documents"):
        actual, expected_spans = rows_by_id.pop(row["doc_id"]), brute_force(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            actual[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(actual["spans"].split(","))
    assert not rows_by_id
