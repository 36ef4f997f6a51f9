from dataclasses import replace
from pathlib import Path

import pytest

from waybill import Settings, SettingsError, read_settings

BASE_CONFIG_PATH = Path(__file__).parents[1] / "conf" / "base.toml"


@pytest.mark.parametrize(
    "day",
    [
        "2025-02-30",
        "01/02/2025",
        "2025-6-30",
        "20250601",
        " 2025-06-10",
        "2025-06-10\n",
        "",
    ],
)
def test_malformed_dates_are_rejected(day):
    with pytest.raises(SettingsError, match="end_date"):
        Settings(end_date=day)


@pytest.mark.parametrize(
    "values",
    [
        {"start_date": "2025-07-01"},
        {"save_mode": "merge"},
        {"layout": "monthly"},
        {"versioned": "yes"},
        {"versioned": True, "layout": "date_folders"},
        {"retained_runs": -1},
        {"valid_units": "CS"},
        {"units_per_case": "20"},
        {"curated_path": "data/processed/"},
        {"curated_path": "data"},
        {"processed_path": "data/curated/by-date"},
        {"input_path": "data/curated/extract.csv"},
        {"colour": "red"},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(SettingsError):
        Settings().override(**values)


def test_override_ignores_none_and_replaces_lists():
    updated = Settings(country="GT").override(
        country=None, bonus_types=[], routine_types=["X"]
    )
    assert (updated.country, updated.bonus_types, updated.routine_types) == (
        "GT",
        (),
        ("X",),
    )


def test_config_precedence_is_arguments_then_environment_then_base(tmp_path):
    base_config = 'country = "EC"\nunits_per_case = 12\nend_date = 2025-03-31'
    (tmp_path / "base.toml").write_text(base_config)
    (tmp_path / "pilot.toml").write_text('country = "GT"\nstart_date = "2025-05-01"')
    settings = read_settings(
        tmp_path / "base.toml", "pilot", end_date="2025-05-31", country=None
    )
    assert settings == Settings(
        environment="pilot",
        country="GT",
        units_per_case=12,
        start_date="2025-05-01",
        end_date="2025-05-31",
    )
    with pytest.raises(SettingsError, match="after"):
        read_settings(tmp_path / "base.toml", "pilot")
    with pytest.raises(SettingsError, match="unlisted.toml"):
        read_settings(tmp_path / "base.toml", "unlisted")


def test_bundled_configs_match_defaults_and_isolate_environments():
    assert replace(read_settings(BASE_CONFIG_PATH), country=None) == Settings()
    develop = read_settings(BASE_CONFIG_PATH, "develop")
    main = read_settings(BASE_CONFIG_PATH, "main")
    assert develop.processed_path != main.processed_path
