"""Load configuration: inputs, filters, business rules and output options."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date
from pathlib import Path, PurePosixPath
from typing import Any

from waybill.schema import CASE_UNIT, STANDARD_UNIT

SAVE_MODES = ("overwrite", "append", "ignore", "error")
LAYOUTS = ("date", "date_country", "date_folders")
CODE_LIST_SETTINGS = ("routine_types", "bonus_types", "valid_units", "valid_types")
DISJOINT_PATH_PAIRS = (
    ("curated_path", "processed_path"),
    ("curated_path", "input_path"),
    ("processed_path", "curated_path"),
)


class SettingsError(ValueError):
    """Raised when settings are invalid or cannot be read."""


def parse_date(text: str, setting_name: str) -> date:
    """Parse `text` as a YYYY-MM-DD date, raising `SettingsError` if it is invalid."""
    message = f"{setting_name} must be a real date written YYYY-MM-DD, not {text!r}"
    if not isinstance(text, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text
    ):
        raise SettingsError(message)
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise SettingsError(message) from error


@dataclass(frozen=True)
class Settings:
    """Settings for one load, validated on construction so errors surface before any data is read.

    Codes are matched against cleaned data exactly as given, so specify them in upper case.
    """

    environment: str = "develop"

    input_path: str = "data/raw"
    csv_options: Mapping[str, Any] = field(default_factory=dict)
    infer_types: bool = False

    curated_path: str = "data/curated"
    processed_path: str = "data/processed"
    output_format: str = "parquet"
    save_mode: str = "overwrite"
    layout: str = "date"
    versioned: bool = False
    retained_runs: int = 30
    retained_hours: float = 0

    start_date: str = "2025-01-01"
    end_date: str = "2025-06-30"
    country: str | None = None

    # Business rules: standard units per case, and the delivery type codes of each class.
    units_per_case: float = 20
    routine_types: tuple[str, ...] = ("ZPRE", "ZVE1")
    bonus_types: tuple[str, ...] = ("Z04", "Z05")
    valid_units: tuple[str, ...] = (CASE_UNIT, STANDARD_UNIT)
    valid_types: tuple[str, ...] = ("ZPRE", "ZVE1", "Z04", "Z05")

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise SettingsError(
                f"start_date {self.start_date} is after end_date {self.end_date}"
            )
        if self.save_mode not in SAVE_MODES:
            raise SettingsError(
                f"save_mode must be one of {SAVE_MODES}, not {self.save_mode!r}"
            )
        if self.layout not in LAYOUTS:
            raise SettingsError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")
        if not isinstance(self.versioned, bool):
            raise SettingsError(
                f"versioned must be true or false, not {self.versioned!r}"
            )
        if self.versioned and self.layout == "date_folders":
            raise SettingsError(
                "date_folders are read without a log, so they cannot be versioned"
            )
        if not isinstance(self.retained_runs, int) or self.retained_runs < 0:
            raise SettingsError(
                f"retained_runs must be a count, not {self.retained_runs!r}"
            )
        if (
            not isinstance(self.retained_hours, int | float)
            or not 0 <= self.retained_hours < 1e6
        ):
            raise SettingsError(
                f"retained_hours must be a duration, not {self.retained_hours!r}"
            )
        if not isinstance(self.units_per_case, int | float):
            raise SettingsError(
                f"units_per_case must be a number, not {self.units_per_case!r}"
            )
        # Overwriting a table would also delete anything nested under its path.
        for table_key, other_key in DISJOINT_PATH_PAIRS:
            if PurePosixPath(getattr(self, other_key)).is_relative_to(
                getattr(self, table_key)
            ):
                raise SettingsError(f"{other_key} must lie outside {table_key}")
        for name in CODE_LIST_SETTINGS:
            codes = getattr(self, name)
            if isinstance(codes, str):
                raise SettingsError(f"{name} must be a list of codes, not {codes!r}")
            object.__setattr__(
                self, name, tuple(code for code in codes if code is not None)
            )

    @property
    def first_day(self) -> date:
        return parse_date(self.start_date, "start_date")

    @property
    def last_day(self) -> date:
        return parse_date(self.end_date, "end_date")

    @property
    def unit_factors(self) -> dict[str, float]:
        """Conversion factors from each source unit to standard units."""
        return {CASE_UNIT: self.units_per_case, STANDARD_UNIT: 1}

    @property
    def allow_lists(self) -> dict[str, tuple[str, ...]]:
        """Allowed codes, keyed by column name."""
        return {"unidad": self.valid_units, "tipo_entrega": self.valid_types}

    @property
    def delivery_classes(self) -> dict[str, tuple[str, ...]]:
        """Delivery type codes for each class, keyed by the class's column suffix."""
        return {"rutina": self.routine_types, "bonificacion": self.bonus_types}

    def override(self, **values: Any) -> Settings:
        """Return a copy with `values` applied. None is ignored; lists are replaced, not merged."""
        unknown = sorted(set(values) - {setting.name for setting in fields(self)})
        if unknown:
            raise SettingsError(f"unknown settings: {', '.join(unknown)}")
        return replace(
            self, **{name: value for name, value in values.items() if value is not None}
        )

    def under(self, root: str) -> Settings:
        """Return a copy that writes the curated and processed layers under `root`."""
        return replace(
            self, curated_path=f"{root}/curated", processed_path=f"{root}/processed"
        )


def read_settings(
    path: str | Path, environment: str | None = None, **overrides: Any
) -> Settings:
    """Read settings from a TOML file, then apply its sibling `<environment>.toml` and `overrides`.

    Only the merged result is validated, so a later source can fix a date range that an earlier
    one leaves reversed.
    """
    values = _read_toml(Path(path))
    if environment:
        values |= _read_toml(Path(path).with_name(f"{environment}.toml"))
        values["environment"] = environment
    values |= {name: value for name, value in overrides.items() if value is not None}
    return Settings().override(**values)


def _read_toml(path: Path) -> dict[str, Any]:
    try:
        values = tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read settings from {path}: {error}") from error
    return {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in values.items()
    }
