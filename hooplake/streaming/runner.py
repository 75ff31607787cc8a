"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hooplake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it stops after
    processing the data available at startup. Each micro-batch reads at most ``files_per_batch`` files.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, str], None],
    trigger: TriggerConfig,
) -> None:
    """Call ``apply_batch`` with each micro-batch and a label that uniquely identifies it.

    Progress is checkpointed in the warehouse under ``name``, and later calls resume from there. On restart,
    Spark replays any in-flight batch with the same rows and label. ``apply_batch`` must either be
    idempotent, or record the label as a table's origin and skip tables that already have it.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )

    def apply_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(batch_df, f"batch {batch_id} of stream {query_id}")

    query = (
        df.writeStream.foreachBatch(apply_labelled_batch)
        .option("checkpointLocation", str(warehouse.root / f"_streams/{name}"))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
