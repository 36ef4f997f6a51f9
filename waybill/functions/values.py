"""Column expressions for codes, identifiers and measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, upper, when


def clean_identifier(value: Column) -> Column:
    """Cast to string and trim spaces, preserving case, tabs and non-breaking spaces."""
    return trim(value.cast("string"))


def clean_code(value: Column) -> Column:
    """Cast to string, trim spaces and convert to uppercase."""
    return upper(clean_identifier(value))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return trim(text) == ""


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def sum_if(condition: Column, value: Column) -> Column:
    """Sum the values in rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def finite_sum(value: Column) -> Column:
    """Sum only the finite values, so that a single NaN does not propagate to the total."""
    return sum_if(is_finite(value), value)
