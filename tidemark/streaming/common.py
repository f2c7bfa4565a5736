"""Shared pieces of the streaming jobs: sources over arriving files and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def arriving_files(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they arrive in ``folder`` (optionally only the files
    whose name matches ``name_glob``), a few files per micro-batch if asked."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def publish_batch(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<out>/batch_id=<id>``, replacing
    that folder if the batch is replayed after a failure."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{BATCH}={batch_id}")
    return write


def run_until_done(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                   output_mode: str = "append") -> None:
    """Process everything available now, then stop (``availableNow``); resumable from the checkpoint."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def published(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Everything published so far, with the micro-batch id of each row."""
    return spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])).parquet(out)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest micro-batch (state updates are cumulative)."""
    rest = [c for c in df.columns if c not in keys and c != BATCH]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH).alias("_r"))
    return agg.select(*keys, *[F.col("_r")[c].alias(c) for c in rest])
