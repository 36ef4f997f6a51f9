"""Helpers for building small test corpora. All texts, names and identifiers are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "version",
    "score",
    "size",
    "spans",
    "shard",
    "lines",
    "a.b",
)


def documents(
    spark: SparkSession, texts: list | dict, clashing: bool = False
) -> DataFrame:
    """Create a `doc_id`, `text` DataFrame from a list of texts, a dict by id, or (id, text) pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return (
        docs.selectExpr("*", *[f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS])
        if clashing
        else docs
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words that contain no digits."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(word_id: int) -> str:
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(word_id))


def read_table_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def preserves_extra_columns(df: DataFrame, *replaced_cols: str) -> bool:
    """Return whether `CONFLICTING_COLUMNS`, except `replaced_cols`, are unchanged in every row."""
    names = [name for name in CONFLICTING_COLUMNS if name not in replaced_cols]
    return all(
        row[name] == "kept" for row in df.toArrow().to_pylist() for name in names
    )
