"""Count the input and output rows of each load step in a single pass."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from waybill.operators.rules import Rule, count_stages_passed
from waybill.plans import layers
from waybill.settings import Settings

STAGES_PASSED_COLUMN = "_stages_passed"


class StageCount(NamedTuple):
    step_no: int
    stage: str
    rows_in: int
    rows_out: int


def build_load_stages(settings: Settings) -> dict[str, list[Rule]]:
    """Return the load steps in order, each mapped to its filter rules."""
    return {
        "headers": [],
        "normalize_text": [],
        "required_values": layers.required_rules(),
        "numeric_bounds": layers.numeric_rules(),
        "domains": layers.domain_rules(settings),
        "scope": layers.scope_rules(settings),
        "units": [],
        "classes": layers.class_rules(settings),
    }


def stage_row_counts(
    raw: DataFrame, settings: Settings = layers.DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per step with `rows_in` and `rows_out`, without writing any output."""
    stages = build_load_stages(settings)
    totals = _with_stages_passed(raw, stages).agg(*_stage_count_aggregates(stages))
    stage_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(stage).alias("stage"),
            col(f"after_{step_no - 1}").alias("rows_in"),
            col(f"after_{step_no}").alias("rows_out"),
        )
        for step_no, stage in enumerate(stages, start=1)
    ]
    return totals.select(inline(array(*stage_structs)))


class StageCounter:
    """Builds the curated layer with an `Observation` that counts rows per step on its first action.

    This avoids an extra scan, but every row must be read to be counted, so the date filter is no
    longer pushed down to a columnar source.
    """

    def __init__(self, raw: DataFrame, settings: Settings) -> None:
        self._stages = build_load_stages(settings)
        self._observation = Observation()
        observed = _with_stages_passed(raw, self._stages)
        observed = observed.observe(
            self._observation, *_stage_count_aggregates(self._stages)
        )
        accepted = observed.filter(
            col(STAGES_PASSED_COLUMN) > list(self._stages).index("scope")
        ).drop(STAGES_PASSED_COLUMN)
        self.curated = layers.standardize_units(accepted, settings)

    def counts(self) -> list[StageCount]:
        """Return the row counts per step, blocking until an action on `curated` has finished."""
        metrics = self._observation.get
        return [
            StageCount(
                step_no,
                stage,
                metrics[f"after_{step_no - 1}"],
                metrics[f"after_{step_no}"],
            )
            for step_no, stage in enumerate(self._stages, start=1)
        ]


def _with_stages_passed(raw: DataFrame, stages: Mapping[str, list[Rule]]) -> DataFrame:
    return layers.clean_lines(raw).withColumn(
        STAGES_PASSED_COLUMN, count_stages_passed(list(stages.values()))
    )


def _stage_count_aggregates(stages: Mapping[str, list[Rule]]) -> list[Column]:
    return [
        count_if(col(STAGES_PASSED_COLUMN) >= n).alias(f"after_{n}")
        for n in range(len(stages) + 1)
    ]
