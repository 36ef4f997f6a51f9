"""Column expressions for parsing raw CSV lines from files with different schemas.

`from_csv` requires a single schema for all rows; these work for any number of fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# A double-quoted field with quotes escaped by doubling. Possessive quantifiers avoid backtracking.
QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into an array of unquoted fields. Empty fields become empty strings.

    Quotes that do not enclose a whole field are treated as literal characters.
    """
    sep_pattern = re.escape(separator)
    field_pattern = (
        rf"{sep_pattern}({QUOTED_FIELD_PATTERN}(?={sep_pattern}|\z)|[^{sep_pattern}]*+)"
    )
    raw_fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, sep_pattern)
    )


def get_field(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of bounds."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.rlike(rf"^{QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(field)
