"""Feed reading, checkpoint folders and tables merged batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linepack.sources.snapshots import current, read_if_written, replace_tables
from linepack.sources.tables import RAW_SCHEMAS

# Micro-batches after which a continuously merged table is written anew.
COMPACT_EVERY = 20


def read_feed(spark: SparkSession, folder: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files named ``<table>*.parquet`` in ``folder``, and the part
    files of folders with such a name."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def stream_checkpoint(out: str, name: str = "main") -> str:
    """The checkpoint folder of one stream writing under ``out``.

    A stream's progress log must live and die with the output it describes:
    kept beside it, a restart resumes exactly where the stored output ends.
    """
    return f"{out.rstrip('/')}/_checkpoints/{name}"


def run_until_idle(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every available input, then stop (restartable from ``checkpoint``)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def add_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store the rows of one micro-batch under ``root``; a replay puts the same rows in their place."""
    batch.write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}")


def merged(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The rows left by ``merge`` of everything stored under ``root``; None if there is nothing yet.

    ``merge`` picks one row for each key, whatever the order and number of copies.
    """
    base = current(spark, root).get("base")
    batches = read_if_written(spark, f"{root}/batches")
    if batches is not None:
        batches = batches.filter(F.col("batch") > (-1 if base is None else base.upto)).drop("batch")
    if base is None:
        return None if batches is None else merge(batches)
    stored = spark.read.parquet(base.folder)
    return stored if batches is None else merge(stored.unionByName(batches))


def merge_batch(batch: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                every: int = COMPACT_EVERY) -> None:
    """Store a micro-batch, and after each ``every`` of them merge all into a new base.

    So a batch costs its own size, and a reader merges a bounded number of batches.
    """
    add_batch(merge(batch), root, batch_id)
    if (batch_id + 1) % every == 0:
        spark = batch.sparkSession
        replace_tables(spark, root, {"base": merged(spark, root, merge)}, upto=batch_id)
