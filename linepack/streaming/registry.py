"""Continuous application of the registry change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepack.plans import lenient, registry
from linepack.session import job_output_dir
from linepack.sources.tables import read_table
from linepack.streaming.common import (merge_batch, merged, read_feed, run_until_idle,
                                       stream_checkpoint)


def apply_changes(batch: DataFrame, table: str, batch_id: int) -> None:
    """Add one micro-batch of change rows; replays and late old changes are harmless."""
    changes = registry.parsed_changes(registry.collapse_changes(batch))
    merge_batch(changes, table, batch_id, registry.newest_rows)


def registry_stream(spark: SparkSession, clean: DataFrame, feed_dir: str, out: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored registry merged with the change feed; return the visible registry."""
    table = f"{out}/registry"
    feed = read_feed(spark, feed_dir, "segment_updates", max_files_per_trigger)
    run_until_idle(feed.writeStream.foreachBatch(lambda df, batch_id: apply_changes(df, table, batch_id)), checkpoint)
    return registry.visible_registry(merged(spark, table, registry.newest_rows))


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored clean registry merged with the registry change feed."""
    clean = lenient.clean_segments(read_table(spark, data_dir, "segments_raw"))
    out = job_output_dir(spark, "stream_registry_upsert", data_dir)
    return registry_stream(spark, clean, data_dir, out,
                           stream_checkpoint(out))
