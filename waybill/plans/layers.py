"""Lazy transformations that build each layer from a batch or streaming DataFrame.

    raw -> cleaned -> quality gate -> scope -> standard units = curated
    curated -> delivery classes -> values -> audit columns    = processed

Every step is a row-level transformation, so the pipeline runs in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waybill import schema
from waybill.operators import columns, measures
from waybill.operators.rules import (
    Rule,
    filter_by_rules,
    not_negative,
    not_null,
    one_of,
    positive,
    within_dates,
)
from waybill.settings import Settings

DEFAULT_SETTINGS = Settings()


def required_rules() -> list[Rule]:
    """Return not-null rules for the date, country, material, delivery type and unit."""
    return [
        not_null(name)
        for name in (schema.DATE_KEY, "pais", "material", "tipo_entrega", "unidad")
    ]


def numeric_rules() -> list[Rule]:
    """Return rules requiring a positive quantity and a non-negative price (free goods are valid)."""
    return [positive("cantidad"), not_negative("precio")]


def domain_rules(settings: Settings) -> list[Rule]:
    """Return rules that check the unit and delivery type against their allow-lists."""
    return [one_of(name, allowed) for name, allowed in settings.allow_lists.items()]


def quality_rules(settings: Settings) -> list[Rule]:
    """Return all quality gate rules, in the order their rejection reasons are reported."""
    return required_rules() + numeric_rules() + domain_rules(settings)


def date_rules(settings: Settings) -> list[Rule]:
    """Return the rule that restricts lines to the run's date range."""
    return [within_dates(schema.DATE_KEY, settings.first_day, settings.last_day)]


def country_rules(settings: Settings) -> list[Rule]:
    """Return the country filter rule; a null or empty setting means all countries."""
    return [one_of("pais", [settings.country])] if settings.country else []


def scope_rules(settings: Settings) -> list[Rule]:
    """Return the date and country rules that define the run's scope."""
    return date_rules(settings) + country_rules(settings)


def class_rules(settings: Settings) -> list[Rule]:
    """Return the rule requiring a routine or bonus delivery type."""
    return [one_of("tipo_entrega", settings.routine_types + settings.bonus_types)]


def standardize_raw_columns(raw: DataFrame) -> DataFrame:
    """Standardize column names, raising an error if a required column is missing."""
    return columns.require_columns(
        columns.standardize_headers(raw), schema.REQUIRED_COLUMNS
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Normalize codes, trim identifiers and cast numeric columns, keeping all rows and columns."""
    return (
        standardize_raw_columns(raw)
        .transform(columns.normalize_categories, schema.CODE_COLUMNS)
        .transform(columns.trim_identifiers, schema.IDENTIFIER_COLUMNS)
        .transform(columns.coerce_numeric, schema.NUMERIC_TYPES)
    )


def quality_gate(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the cleaned, valid lines for all dates and countries, without deduplicating."""
    return _filter_valid_lines(clean_lines(raw), settings)


def get_accepted_lines(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned, valid lines for the run's date range and country."""
    return _filter_valid_lines(
        filter_by_rules(clean_lines(raw), scope_rules(settings)), settings
    )


def _filter_valid_lines(cleaned: DataFrame, settings: Settings) -> DataFrame:
    # Exclude the date key from the barrier so date filters are still pushed down to the scan.
    expensive_columns = [
        name for name in schema.REQUIRED_COLUMNS if name != schema.DATE_KEY
    ]
    return filter_by_rules(
        columns.add_pushdown_barrier(cleaned, expensive_columns),
        quality_rules(settings),
    )


def with_standard_quantity(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `cantidad_estandar`, the quantity in single units, to cleaned lines."""
    factors = settings.unit_factors
    return measures.convert_units(
        lines, "cantidad", "unidad", factors, "cantidad_estandar"
    )


def standardize_units(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert cleaned lines to the curated schema, with source and standard quantities and units."""
    return (
        with_standard_quantity(lines, settings)
        .transform(columns.tag_source_columns, ("cantidad", "unidad"))
        .withColumn("unidad_estandar", lit(schema.STANDARD_UNIT))
    )


def curated_layer(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the curated layer: accepted lines in standard units, with all source columns."""
    return standardize_units(get_accepted_lines(raw, settings), settings)


def with_class_quantities(
    curated: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add one quantity column per delivery class to curated lines."""
    codes_by_column = {
        f"cantidad_{name}": codes for name, codes in settings.delivery_classes.items()
    }
    return measures.split_by_class(
        curated, "cantidad_estandar", "tipo_entrega", codes_by_column
    )


def with_total_quantity(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the sum of the class quantities. A delivery type in both classes is counted twice."""
    quantity_columns = [f"cantidad_{name}" for name in settings.delivery_classes]
    return measures.add_row_total(lines, quantity_columns, "cantidad_total_estandar")


def with_class_values(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add one value column per delivery class."""
    value_to_quantity = {
        f"valor_{name}": f"cantidad_{name}" for name in settings.delivery_classes
    }
    return measures.split_amount_by_class(lines, "precio", value_to_quantity)


def processed_layer(
    curated: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    loaded_at: datetime | None = None,
    final_columns: Sequence[str] = schema.PROCESSED_COLUMNS,
) -> DataFrame:
    """Build the processed layer: one row per routine or bonus line, with per-class measures.

    Any `final_columns` missing from the input are omitted rather than filled with nulls.
    """
    return (
        filter_by_rules(curated, class_rules(settings))
        .transform(with_class_quantities, settings)
        .transform(with_total_quantity, settings)
        .transform(with_class_values, settings)
        .transform(columns.audit_columns, settings.environment, loaded_at)
        .transform(columns.select_available, final_columns)
    )
