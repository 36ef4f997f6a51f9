"""Stream raw lines into versioned layers, alongside corrective batch loads and reloads.

Each micro-batch commits both layers atomically, so readers never see curated ahead of processed
and a bad batch can be rolled back. Unlike the file sinks in `ingest`, these tables also accept
writes from other streams and batch jobs, and small files are compacted while the stream runs.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame

from waybill.maintenance.feeds import load_batch, compact_and_expire_layers
from waybill.plans.job import processed_table
from waybill.plans.layers import curated_layer, processed_layer
from waybill.settings import Settings, SettingsError
from waybill.sinks.retention import HistoryError
from waybill.sinks.versioned import VersionedTable
from waybill.streaming.runtime import CHECKPOINT_DIR, StreamingJob, start


def start_layers(
    raw_df: DataFrame,
    settings: Settings,
    trigger_interval: str | None = None,
    name: str = "arrivals",
    tidy_every: int | None = 8,
) -> StreamingJob:
    """Append the accepted lines of a raw stream to both layers.

    The returned job's `table` is the processed table. Each stream writing to the same layers needs
    a unique `name`. Every `tidy_every` batches, small folders are compacted and old runs expire.
    Each batch counts as a run, so set `retained_hours` to cover the longest read or reload. If the
    checkpoint is lost, the stream fails rather than ingesting all its files again.
    """
    if not settings.versioned:
        raise SettingsError("only versioned layers take a batch in one commit")
    if not re.fullmatch(r"[\w-]+", name):
        raise SettingsError(
            f"a stream's name is letters, digits, - and _, not {name!r}"
        )
    schema = processed_layer(curated_layer(raw_df, settings), settings).schema
    table = processed_table(raw_df.sparkSession, settings, schema)
    checkpoint_dir = f"{CHECKPOINT_DIR}-{name}"
    table.check_layout()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(
            batch_df, settings, _get_stream_id(table, name, checkpoint_dir), batch_id
        )
        if tidy_every and (batch_id + 1) % tidy_every == 0:
            compact_and_expire_layers(
                batch_df.sparkSession, settings, max(tidy_every, 2)
            )

    return start(
        raw_df.writeStream.foreachBatch(process_batch),
        table,
        trigger_interval,
        checkpoint_dir,
    )


def _get_stream_id(table: VersionedTable, name: str, checkpoint_dir: str) -> str:
    """Return `<name>/<query ID>`, since batch IDs are only meaningful within one checkpoint."""
    query_id = json.loads((table.folder / checkpoint_dir / "metadata").read_text())[
        "id"
    ]
    for stream_id in table.log.latest().batches:
        if stream_id.startswith(f"{name}/") and stream_id != f"{name}/{query_id}":
            raise HistoryError(
                f"{table.path} has batches of {name} from another checkpoint"
            )
    return f"{name}/{query_id}"
