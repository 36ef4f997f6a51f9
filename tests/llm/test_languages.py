import re
import zlib

import pytest
import zstandard

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, create_df
from waybill.llm.languages import fit_dictionaries, identify_language
from waybill.llm.queries import document_languages

ENGLISH_TEXT = (
    "the weather is rather nice this morning and the children are playing in the garden"
)
GERMAN_TEXT = "das wetter ist heute morgen ziemlich schön und die kinder spielen draußen im garten"


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "text string, lang string")


def test_fit_uses_only_distinct_labelled_texts_with_letters(spark):
    rows = [(ENGLISH_TEXT, "en")] * 3 + [
        (GERMAN_TEXT, "de"),
        (GERMAN_TEXT, None),
        (None, "fr"),
        ("123", "es"),
    ]
    dictionaries = fit_dictionaries(create_labelled_df(spark, rows))
    assert dictionaries == {"de": GERMAN_TEXT.encode(), "en": ENGLISH_TEXT.encode()}
    assert fit_dictionaries(create_labelled_df(spark, [])) == {}
    with pytest.raises(ValueError, match="more than 1"):
        fit_dictionaries(create_labelled_df(spark, rows), max_languages=1)


def test_fit_limits_sample_size_without_truncating_texts(spark):
    texts = [generate_text(i, 150 + i) for i in range(40)]
    rows = [
        *[(text, "many") for text in texts],
        (long_text := generate_text(99, 60_000), "one"),
    ]
    dictionaries = fit_dictionaries(create_labelled_df(spark, rows), sample_texts=4)
    sampled_texts = [text for text in texts if text.encode() in dictionaries["many"]]
    assert len(sampled_texts) == 4 and len(dictionaries["many"]) == len(
        " ".join(sampled_texts)
    )
    assert dictionaries["one"] == long_text.encode()


def test_predictions_match_zstandard_reference(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    dictionaries = fit_dictionaries(docs)
    compressors = {}
    for lang, content in dictionaries.items():
        zstd_dict = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=6)
        compressors[lang] = zstandard.ZstdCompressor(
            6, zstd_dict, write_content_size=False
        )
    for row in (
        identify_language(docs, dictionaries).filter(r"text RLIKE '\\p{L}'").collect()
    ):
        normalized = b" ".join(
            re.findall(rb"[a-z\x80-\xff]+", row.text.lower().encode())
        )
        chunks = [
            normalized[start : start + 1_024]
            for start in range(0, len(normalized), 1_024)
        ]
        (best_size, best_lang), (second_size, _), *_ = sorted(
            (sum(len(compressor.compress(chunk)) for chunk in chunks), lang)
            for lang, compressor in compressors.items()
        )
        assert (row.best_language, row.margin) == (
            best_lang,
            second_size / best_size - 1,
        )
        assert row.language == (best_lang if row.margin >= 0.02 else "und")


def test_edge_case_texts(spark):
    dictionaries = {"en": ENGLISH_TEXT.encode(), "de": GERMAN_TEXT.encode()}
    mostly_german = ENGLISH_TEXT + f" {GERMAN_TEXT}" * 5_000
    texts = [
        None,
        "",
        "12 + 3 😀",
        "THE CHILDREN ARE PLAYING!",
        mostly_german,
        "日本語",
        "日本語",
    ]
    result_df = identify_language(documents(spark, texts, clashing=True), dictionaries)
    predictions = {
        doc_id: (row["language"], row["best_language"])
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert [predictions[doc_id] for doc_id in range(5)] == [("und", "und")] * 3 + [
        ("en", "en"),
        ("de", "de"),
    ]
    assert (
        predictions[5] == predictions[6] == ("und", "de")
    ), "a tie is rejected, and goes to the first name"
    assert preserves_extra_columns(result_df, "score")


def test_empty_dictionaries_or_input(spark):
    docs = documents(spark, [ENGLISH_TEXT])
    assert identify_language(docs, {}).select("language", "score").first() == (
        "und",
        0.0,
    )
    assert identify_language(docs, {"en": b"the"}).first().language == "en"
    assert identify_language(docs.limit(0), {"en": b"the"}).collect() == []


def test_held_out_accuracy(spark):
    predictions = collect_by_id(document_languages(spark, data_dir("sf0.01")))
    held_out = [
        row
        for row in read_table_rows("documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
