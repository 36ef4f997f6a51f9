"""Named versions of the layers, such as a month-end close, that are exempt from expiry.

A release pins the directories of its version without copying data. Its manifest records a row count
and checksum for each layer and date, both independent of row order and file layout. The manifest is
used to detect data loss or corruption and to identify restated dates. It protects against
accidents, not against tampering by someone who can also write to the manifest.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from waybill.functions.dates import to_date_key_literal
from waybill.plans.job import get_commit_log
from waybill.plans.stored import LayersSnapshot, open_layers
from waybill.schema import DATE_KEY, LOAD_TIME_COLUMN
from waybill.settings import Settings, SettingsError
from waybill.sinks.commit_log import CommitLog, Version
from waybill.sinks.folders import Folder
from waybill.sinks.table import DRAFT_PREFIX
from waybill.sinks.versioned import ROOT_PARTITION

log = logging.getLogger(__name__)

MANIFEST_DIR = "_seals"
MANIFEST_SCHEMA = f"layer string, {DATE_KEY} int, rows bigint, digest decimal(38)"


def fingerprints(
    df: DataFrame, key: str, ignored_columns: Collection[str] = ()
) -> DataFrame:
    """Return the row count (`rows`) and sum of row hashes (`digest`) for each value of `key`.

    Duplicate rows each count. Row order, column order and all-null columns do not affect the
    result. Rows are partially aggregated before the shuffle, so skewed keys are safe.
    """
    # xxhash64 skips nulls, so prefix each value with its column name to detect shifted values.
    columns = sorted(set(df.columns) - set(ignored_columns))
    name_value_pairs = [
        (when(df[name].isNotNull(), lit(name)), df[name]) for name in columns
    ]
    digest = F.sum(
        xxhash64(*[part for pair in name_value_pairs for part in pair]).cast(
            "decimal(38)"
        )
    )
    return df.groupBy(key).agg(count("*").alias("rows"), digest.alias("digest"))


@dataclass(frozen=True)
class ReleaseManager:
    """Manages releases of the versioned layers configured in `settings`."""

    spark: SparkSession
    settings: Settings

    def __post_init__(self) -> None:
        if not self.settings.versioned:
            raise SettingsError("only versioned layers have releases")

    @cached_property
    def log(self) -> CommitLog:
        return get_commit_log(self.spark, self.settings)

    def create(self, name: str, version: int | None = None) -> LayersSnapshot:
        """Create a named release of a version (the latest by default), scanning each layer once.

        The name is committed last, so every release has a manifest. Numeric names are rejected, as
        are names already in use unless the same version is requested again.
        """
        if not name.strip() or name.isdecimal():
            raise SettingsError(
                f"a release needs a name that is no number, not {name!r}"
            )
        if (
            existing_version := self.log.latest().releases.get(name, version)
        ) != version:
            raise SettingsError(f"{name} already names version {existing_version}")
        layers = open_layers(self.spark, self.settings, version)
        self._store_seal(layers)
        self.log.release(name, layers.version.number)
        log.info("version %d is released as %s", layers.version.number, name)
        return layers

    def withdraw(self, name: str) -> None:
        """Remove a release. The next expiry deletes directories that are no longer referenced."""
        self.log.withdraw(name)

    def seal(self, name: str) -> DataFrame:
        """Read the manifest: `rows` and `digest` per `layer` and date, as of the release."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            self._place(self.log.version(name)).path
        )

    def verify(self, name: str) -> DataFrame:
        """Return the manifest's `sealed_rows`, the currently readable `rows` and an `unchanged`
        flag per layer and date. Missing and corrupt files are reported rather than raising.
        """
        layers = open_layers(self.spark, self.settings, name)
        actual_df = _build_manifest(
            layers.curated.surviving_rows(), layers.processed.surviving_rows()
        )
        return _compare_manifests(self.seal(name), actual_df)

    def restatements(self, name: str) -> DataFrame:
        """Compare a release's processed layer with the latest version, ignoring load time.

        Returns the release's `sealed_rows`, the latest `rows` and an `unchanged` flag per date.
        Reads no data files of the release, and only the latest version's dates written since then.
        """
        latest_table = open_layers(self.spark, self.settings).processed
        changed_dates = set(
            map(
                _parse_date_key,
                latest_table.changed_partitions(self.log.version(name).number),
            )
        )
        changed_df = latest_table.read(
            [
                partition
                for partition in latest_table.stored_partitions()
                if _parse_date_key(partition) in changed_dates
            ]
        )
        manifest_df = self.seal(name).filter(col("layer") == latest_table.name)
        unchanged_manifest_df = manifest_df.filter(~col(DATE_KEY).isin(*changed_dates))
        return _compare_manifests(
            manifest_df,
            unchanged_manifest_df.union(
                _fingerprint_layer(latest_table.name, changed_df)
            ),
        ).drop("layer")

    def restore(
        self, target: int | str, date_range: tuple[str, str] | None = None
    ) -> LayersSnapshot:
        """Restore a release or unexpired version as the latest version, without copying data.

        With an inclusive `date_range`, only those dates of the processed layer are restored, for
        all countries. Dates that were empty in the target are cleared. The restore is itself a run
        and can be undone. In-progress runs that would overwrite a restored date are rejected.
        """

        def is_in_range(partition: str) -> bool:
            return (
                partition != ROOT_PARTITION
                and start_key <= _parse_date_key(partition) <= end_key
            )

        if date_range:
            scope = self.settings.override(
                start_date=date_range[0], end_date=date_range[1]
            )
            start_key = to_date_key_literal(scope.first_day)
            end_key = to_date_key_literal(scope.last_day)
        restored_version = self.log.restore(target, is_in_range if date_range else None)
        return open_layers(self.spark, self.settings, restored_version.number)

    def _store_seal(self, layers: LayersSnapshot) -> None:
        manifest_dir = self._place(layers.version)
        if manifest_dir.exists():
            return
        with (layers.processed.folder / MANIFEST_DIR).draft(
            DRAFT_PREFIX
        ) as staging_dir:
            _build_manifest(
                layers.curated.read(), layers.processed.read()
            ).write.parquet(staging_dir.path)
            try:
                staging_dir.move_to(manifest_dir)
            except OSError:
                if not manifest_dir.exists():
                    raise

    def _place(self, version: Version) -> Folder:
        return (
            Folder(self.spark, self.settings.processed_path) / MANIFEST_DIR / version.id
        )


def _build_manifest(curated_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    return _fingerprint_layer("curated", curated_df).union(
        _fingerprint_layer("processed", processed_df)
    )


def _fingerprint_layer(layer: str, df: DataFrame) -> DataFrame:
    return fingerprints(df, DATE_KEY, [LOAD_TIME_COLUMN]).select(
        lit(layer).alias("layer"), "*"
    )


def _compare_manifests(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    def sum_side(name: str, is_expected: bool) -> Column:
        return F.sum(when(col("is_sealed") == is_expected, col(name)).otherwise(0))

    tagged_dfs = [
        df.withColumn("is_sealed", lit(df is expected_df))
        for df in (expected_df, actual_df)
    ]
    counts_match, digests_match = [
        sum_side(name, True) == sum_side(name, False) for name in ("rows", "digest")
    ]
    count_columns = sum_side("rows", True).alias("sealed_rows"), sum_side(
        "rows", False
    ).alias("rows")
    grouped = tagged_dfs[0].union(tagged_dfs[1]).groupBy("layer", DATE_KEY)
    return grouped.agg(
        *count_columns, (counts_match & digests_match).alias("unchanged")
    )


def _parse_date_key(partition: str) -> int:
    return int(partition.partition("/")[0])
