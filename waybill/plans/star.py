"""Delivery star schema: a date-partitioned fact table with material and route dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.types import StructType

from waybill.operators.columns import null_safe_join_condition
from waybill.operators.ordered import add_running_sum
from waybill.plans import layers, views
from waybill.schema import DATE_KEY
from waybill.settings import Settings
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.snapshot import SnapshotTable
from waybill.workspace import materialize, scratch

FACT_SCHEMA = (
    f"pais string, {DATE_KEY} int, transporte bigint, tipo_entrega string, precio double, "
    "cantidad_estandar double, material_key bigint, route_key bigint"
)
MATERIAL_DIM_SCHEMA = "material_key bigint, material string, familia string"
ROUTE_DIM_SCHEMA = (
    "route_key bigint, ruta bigint, centro string, valid_from date, valid_until date"
)
ROUTE_PERIOD_KEY = ["ruta", "valid_from"]


@dataclass(frozen=True)
class StarSchema:
    """Fact and dimension tables stored under a common path.

    Surrogate keys come from append-only key registries, so they are stable across loads. The
    dimensions are rebuilt from those registries and the current reference data.
    """

    spark: SparkSession
    path: str

    @property
    def facts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/facts", StructType.fromDDL(FACT_SCHEMA)
        )

    @property
    def materials(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            f"{self.path}/materials",
            StructType.fromDDL(MATERIAL_DIM_SCHEMA),
        )

    @property
    def routes(self) -> SnapshotTable:
        """SCD Type 2 route dimension, with one row per route and validity period.

        Deliveries outside all of a route's periods map to an extra row with null dates.
        """
        return SnapshotTable(
            self.spark, f"{self.path}/routes", StructType.fromDDL(ROUTE_DIM_SCHEMA)
        )

    def load(
        self, raw: DataFrame, catalog: DataFrame, routes: DataFrame, settings: Settings
    ) -> None:
        """Overwrite the fact partitions for the valid calendar dates that the run has lines for.

        Materials and routes missing from the reference data are added as inferred members.
        Dimensions are written before facts, so an interrupted load leaves no orphaned facts and
        can be rerun.
        """
        lines = layers.with_standard_quantity(
            layers.get_accepted_lines(raw, settings), settings
        )
        fact_columns = [
            name for name in self.facts.schema.names if not name.endswith("_key")
        ]
        with scratch(self.spark):
            periods = route_periods(routes)
            lines = join_route_periods(
                lines.select(*fact_columns, "material", "ruta"), periods
            )
            lines = materialize(lines, "lines")
            for dimension, reference_data, natural_key in (
                (self.materials, catalog.select("material", "familia"), ["material"]),
                (self.routes, periods, ROUTE_PERIOD_KEY),
            ):
                members = lines.select(natural_key).union(
                    reference_data.select(natural_key)
                )
                key_mapping = self._register(dimension, members)
                dimension.write(key_mapping.join(reference_data, natural_key, "left"))
                join_condition = null_safe_join_condition("line", "key", natural_key)
                joined = lines.alias("line").join(
                    key_mapping.alias("key"), join_condition
                )
                lines = joined.select("line.*", dimension.schema.names[0])
            self.facts.write(lines, "overwrite")

    def read(self) -> DataFrame:
        """Return the facts joined to both dimensions."""
        joined = self.facts.read().join(self.materials.read(), "material_key")
        joined = joined.join(self.routes.read(), "route_key")
        columns = [*self.facts.schema.names[:-2], *self.materials.schema.names]
        return joined.select(*columns, *self.routes.schema.names)

    def _register(self, dimension: SnapshotTable, members: DataFrame) -> DataFrame:
        """Assign surrogate keys to new members and return the dimension's full key mapping."""
        surrogate_key = dimension.schema.names[0]
        natural_key = members.columns
        schema = StructType(
            [dimension.schema[name] for name in (surrogate_key, *natural_key)]
        )
        registry = SnapshotTable(
            self.spark, f"{self.path}/registers/{surrogate_key}", schema
        )
        existing_members = registry.read()
        new_members = members.distinct().alias("new")
        new_members = new_members.join(
            existing_members.alias("known"),
            null_safe_join_condition("new", "known", natural_key),
            "left_anti",
        )
        numbered = add_running_sum(
            new_members.withColumn("all", lit(0)), ["all"], natural_key, lit(1)
        )
        max_key = existing_members.agg(F.max(surrogate_key)).first()[0] or 0
        registry.write(
            numbered.withColumn(surrogate_key, col("sum_before") + max_key + 1),
            "append",
        )
        return registry.read()


def route_periods(routes: DataFrame) -> DataFrame:
    """Return each route's depot assignments with their validity periods.

    The result is materialized because adaptive query execution (AQE) cannot split a skewed route
    key when joining directly to the output of a window function.
    """
    route_window = Window.partitionBy("ruta").orderBy("vigente_desde")
    periods = routes.select(
        "ruta",
        "centro",
        col("vigente_desde").alias("valid_from"),
        lead("vigente_desde").over(route_window).alias("valid_until"),
    )
    return materialize(periods, "route-periods")


def join_route_periods(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `valid_from` of the route period in effect on each line's date, or null if there is none.

    Lines without a valid calendar date are dropped.
    """
    line_date = col("fecha")
    valid_until = col("valid_until")
    in_period = (line_date >= col("valid_from")) & (
        valid_until.isNull() | (line_date < valid_until)
    )
    same_route = col("line.ruta") == col("period.ruta")
    dated_lines = views.filter_valid_dates(lines).alias("line")
    joined = dated_lines.join(periods.alias("period"), same_route & in_period, "left")
    return joined.select(*[f"line.{name}" for name in lines.columns], "valid_from")
