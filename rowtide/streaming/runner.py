"""Run a streaming query that writes to a table through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.inputs import Dataset
from rowtide.tables.snapshot import Step

QUERY_ID_PROPERTY = "sql.streaming.queryId"
STREAM_STEP = "batches of"


@dataclass(frozen=True)
class Pace:
    """Trigger at the interval ``every`` until stopped or, by default, process the available data and stop.

    ``files_per_batch`` limits the micro-batch size when catching up on a large backlog.
    """

    every: timedelta | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()

BatchHandler = Callable[[DataFrame, Step], object]


def run_stream(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    trigger: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``handler(batch_df, step)`` for each micro-batch of ``stream_df`` and block until the query terminates.

    Spark marks the batch as committed in ``checkpoint`` once ``handler`` returns, and replays the
    same batch after a failure. A table that commits with ``step`` therefore applies it exactly once.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        handler(batch_df, Step(f"{STREAM_STEP} {query_id}", batch_id))

    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    if trigger.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger.every // timedelta(milliseconds=1)} milliseconds"
        )
    writer.start().awaitTermination()


def follow(
    spark: SparkSession,
    dataset: Dataset,
    location: str,
    checkpoint: str,
    handler: BatchHandler,
    trigger: Pace = AVAILABLE_NOW,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Stream the files arriving at ``location`` through ``run_stream``.

    Put filters and projections in ``transform``: they are not pushed down to the scan from ``handler``.
    """
    run_stream(
        transform(dataset.stream(spark, location, trigger.files_per_batch)),
        checkpoint,
        handler,
        trigger,
    )
