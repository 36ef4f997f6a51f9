"""Standardize column names to lowercase ASCII words joined by single underscores.

Accents and compatibility forms are normalized (`Nº Guía` becomes `no_guia`), characters with no
ASCII equivalent are dropped, and camelCase is not split.
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    transform,
)

NON_ASCII_PATTERN = r"[^\x00-\x7f]"
WORD_PATTERN = "[a-z0-9]+"


def standard_name(name: str) -> str:
    """Standardize a column name. The result is empty if the name has no letters or digits."""
    ascii_name = re.sub(NON_ASCII_PATTERN, "", unicodedata.normalize("NFKD", name))
    return "_".join(re.findall(WORD_PATTERN, ascii_name.lower()))


def standardize_names(names: Column) -> Column:
    """Apply the `standard_name` rules to each element of an array column.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Use this on headers
    only, not on data lines.
    """

    def normalize_unicode(headers):
        return headers.map(
            lambda header: [unicodedata.normalize("NFKD", name) for name in header],
            na_action="ignore",
        )

    def to_snake_case(name: Column) -> Column:
        ascii_name = lower(regexp_replace(name, NON_ASCII_PATTERN, ""))
        return array_join(regexp_extract_all(ascii_name, lit(WORD_PATTERN), 0), "_")

    return transform(
        pandas_udf(normalize_unicode, "array<string>")(names), to_snake_case
    )
