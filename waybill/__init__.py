"""Layered ETL and analytics for product deliveries, built on Spark DataFrames."""

from waybill.plans.job import Load, StagedLoad, load, run, stage
from waybill.plans.layers import curated_layer, processed_layer, quality_gate
from waybill.plans.stored import open_curated, open_layers, open_processed
from waybill.settings import Settings, SettingsError, read_settings
from waybill.sinks.retention import HistoryError
from waybill.sinks.table import LayoutError, OutputExistsError

__all__ = [
    "HistoryError",
    "LayoutError",
    "Load",
    "OutputExistsError",
    "Settings",
    "SettingsError",
    "StagedLoad",
    "curated_layer",
    "load",
    "open_curated",
    "open_layers",
    "open_processed",
    "processed_layer",
    "quality_gate",
    "read_settings",
    "run",
    "stage",
]
