"""Row-wise operators that convert quantities and split them into per-class columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when


def convert_units(
    df: DataFrame,
    quantity_col: str,
    unit_col: str,
    factors: Mapping[str, float],
    output_col: str,
) -> DataFrame:
    """Add the quantity multiplied by its unit's conversion factor, or null for an unknown unit."""
    factor_exprs = [
        when(col(unit_col) == code, float(factor)) for code, factor in factors.items()
    ]
    return df.withColumn(output_col, col(quantity_col) * coalesce(*factor_exprs))


def split_by_class(
    df: DataFrame,
    quantity_col: str,
    code_col: str,
    classes: Mapping[str, Iterable[str]],
) -> DataFrame:
    """Add a column per class: the quantity if the row's code is in the class, else 0.

    Classes are evaluated independently, so a code in two classes populates both columns.
    """
    return df.withColumns(
        {
            name: when(
                col(code_col).isin(sorted(set(codes))), col(quantity_col)
            ).otherwise(0.0)
            for name, codes in classes.items()
        }
    )


def add_row_total(df: DataFrame, names: Iterable[str], output_col: str) -> DataFrame:
    """Add the row-wise sum of the named columns, or null if any of them is null."""
    return df.withColumn(output_col, reduce(add, map(col, names)))


def split_amount_by_class(
    df: DataFrame, amount_col: str, quantity_cols: Mapping[str, str]
) -> DataFrame:
    """Add a column per class: the line's amount if the class's quantity is positive, else 0.

    `quantity_cols` maps each output column to its quantity column. The amount is the line total,
    so it is not multiplied by the quantity.
    """
    return df.withColumns(
        {
            name: when(col(quantity_col) > 0, col(amount_col)).otherwise(0.0)
            for name, quantity_col in quantity_cols.items()
        }
    )
