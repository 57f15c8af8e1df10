"""Exactly-once sinks for streaming aggregations.

A stateful stream in update mode emits, per micro-batch, the keys whose
value changed. `run_snapshots` writes each micro-batch to its own folder
named by the batch (epoch) id, replacing that folder on a retry, so a
restart that replays a batch rewrites the same files instead of doubling
them. `latest_values` reads the folders back and keeps, per key, the row of
the newest batch: the current value of every key.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortcast.sources.sinks import stage

log = logging.getLogger(__name__)

CHAINED_STATE = "spark.sql.streaming.statefulOperator.allowMultiple"


def start_snapshots(updates: DataFrame, out_dir: str, checkpoint_dir: str,
                    output_mode: str = "update", once: bool = True) -> StreamingQuery:
    """Start writing each micro-batch of `updates` to `<out_dir>/epoch=<id>`.

    With `once` the query processes what is available now and stops.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"epoch={epoch_id}"))

    writer = (updates.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has consumed its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def read_snapshots(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All snapshot rows with their `epoch` column; empty when nothing was written."""
    try:
        return spark.read.parquet(out_dir)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], f"{schema}, epoch int")
        raise


def fixed_table(df: DataFrame, path: str) -> DataFrame:
    """`df` as it was when `path` was first asked for: written once, then read back on every start."""
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    return stage(df, path)


def latest_values(snapshots: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the newest micro-batch."""
    # A batch has one row per key. Single values are kept in hash tables, while a struct of them would be sorted.
    return snapshots.groupBy(*keys).agg(*[F.max_by(v, "epoch").alias(v) for v in values])


def run_closed_windows(windowed: DataFrame, out_dir: str, checkpoint_dir: str,
                       summary: tuple[Callable[[DataFrame], DataFrame], str] | None = None) -> None:
    """Write each window's rows once the watermark closes it, and a summary of them to a second folder if asked.

    Each batch has a folder of its own, which a replay after a restart
    rewrites, so rows are neither lost nor repeated. Rows that came after
    their window was closed are counted in a warning.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        path = os.path.join(out_dir, f"epoch={epoch_id}")
        batch.write.mode("overwrite").parquet(path)
        if summary:
            summarize, folder = summary
            closed = batch.sparkSession.read.schema(batch.schema).parquet(path)
            summarize(closed).write.mode("overwrite").parquet(os.path.join(folder, f"epoch={epoch_id}"))

    writer = (windowed.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True))
    conf = windowed.sparkSession.conf
    chained = conf.get(CHAINED_STATE)
    # Spark takes a second watermark only where stateful operators can't follow
    # one another; a query keeps the setting it was started with.
    conf.set(CHAINED_STATE, "false")
    try:
        query = writer.start()
    finally:
        conf.set(CHAINED_STATE, chained)
    run_to_end(query)
    dropped = sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])
    if dropped:
        log.warning("%d groups of rows arrived after their window was closed and were left out of %s", dropped, out_dir)


def open_window_state(spark: SparkSession, checkpoint_dir: str, schema: str) -> DataFrame:
    """Windows a streaming aggregation still holds open, read from its checkpointed state.

    Uses the state data source: one row per open (key, window) with the
    running aggregate. Returns the key columns without the window and the
    aggregate value, in that order, under the names of `schema`.
    """
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        state = spark.read.format("statestore").load(checkpoint_dir)
    except Exception as e:
        if "STATE_STORE" in str(e) or "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    key_fields = [f.name for f in state.schema["key"].dataType.fields]
    value_field = state.schema["value"].dataType.fields[0].name
    cols = [F.col(f"key.{k}") for k in key_fields if k != "window"]
    cols += [F.col(f"value.{value_field}")]
    return state.select(*[c.alias(n) for c, n in zip(cols, names)])
