"""Base class for file-backed tables, and format options for lossless round trips."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from waybill.sinks.folders import OWN_FILES, Folder

# By default, text formats lose microseconds, leading/trailing whitespace and quoted line breaks.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Parquet and ORC have built-in compression. Readers detect gzip by file extension, so existing
# uncompressed files remain readable.
_GZIP_OPTIONS = {"compression": "gzip"}
WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_GZIP_OPTIONS},
    "json": {**_TIMESTAMP_OPTIONS, **_GZIP_OPTIONS},
}
READ_OPTIONS = {
    # With a null sentinel that matches no real value, an empty field is null and `""` is an
    # empty string.
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"},
    "json": _TIMESTAMP_OPTIONS,
}

# Hadoop commits all completed task output under this attempt ID, including output left by a
# killed job. A unique ID per write avoids committing those orphaned files.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
FILE_NAME_OPTION = "mapreduce.output.basename"
# Metadata log of a streaming file sink. When present, Spark reads only the files listed in it.
STREAM_METADATA_DIR = "_spark_metadata"
# Subfolders for an unversioned table's replaced data and for all of a versioned table's data.
REPLACED, VERSIONS = "_replaced", "_versions"
# Prefixes of hidden staging folders: first this library's, then Spark's.
REWRITE_PREFIX = "_rewrite-"
DRAFT_PREFIX = "_draft-"
TEMP_PREFIXES = (REWRITE_PREFIX, DRAFT_PREFIX, ".spark-staging-", "_temporary")


class OutputExistsError(RuntimeError):
    """Raised when a write in `error` mode finds existing data. `partitions` lists the conflicts."""

    def __init__(self, path: str, partitions: Iterable[str] = ()) -> None:
        self.path = path
        self.partitions = sorted(partitions)
        shown = self.partitions[:10]
        num_omitted = len(self.partitions[10:])
        message = f"{path} already holds data"
        if shown:
            message += f", including {', '.join(shown)}"
        super().__init__(
            f"{message} and {num_omitted} more" if num_omitted else message
        )


class LayoutError(RuntimeError):
    """Raised when the existing directory layout does not match the one a write expects."""


@dataclass(frozen=True)
class FileTable:
    """A table stored under one path as files with a common format and schema."""

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def has_data(self) -> bool:
        return self.folder.has_data()

    def recover(self) -> None:
        """Complete any write that was interrupted while publishing its files. No-op by default."""

    def transaction(self, operation: str) -> AbstractContextManager[Self]:
        """Return a context that groups writes. Unversioned tables publish each one immediately."""
        return nullcontext(self)

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema.toNullable()).limit(0)

    def _reader(self) -> DataFrameReader:
        options = READ_OPTIONS.get(self.format, {})
        return (
            self.spark.read.format(self.format).schema(self.schema).options(**options)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if (self.folder / STREAM_METADATA_DIR).exists():
            raise LayoutError(
                f"{self.path} is fed by a stream; readers would miss other files"
            )
        if (self.folder / VERSIONS).exists():
            raise LayoutError(
                f"{self.path} is versioned; a plain write would bypass its log"
            )
        options = {
            ATTEMPT_OPTION: secrets.randbits(30) + 1,
            FILE_NAME_OPTION: OWN_FILES,
        }
        options |= WRITE_OPTIONS.get(self.format, {})
        return df.write.format(self.format).options(**options)
