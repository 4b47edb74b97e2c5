"""Daily views kept current as trip files load.

The stream reads the raw table's load ledger. Late rows, whose pickup precedes rows already seen, always count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripyard.streaming.ingest import MAX_FILE_AGE
from tripyard.warehouse.demand_store import DemandStore, FileContributionStore
from tripyard.warehouse.tables import LEDGER_SCHEMA, RawTripTable


def start_store_refresh(
    spark: SparkSession,
    raw_root: str,
    store: FileContributionStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    then: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Keep a per-file contribution store current from the raw table's load ledger.

    The stream reads ledger rows, which the load writes only after a file's
    partition is committed, so every file is read complete. Each micro-batch
    counts the files whose latest ledger entry the store lacks: new ones, those loaded again
    and those withdrawn. The store replaces a file's contribution rather than adding to it,
    so a replayed micro-batch, or a load rerun after a stop, never counts a file twice.
    ``then`` runs after each refresh, within the same micro-batch.
    """
    raw = RawTripTable(spark, raw_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.refresh_from(raw)
            if then:
                then()

    ledger = spark.readStream.schema(LEDGER_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(raw.ledger_path)
    writer = ledger.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_demand_store_refresh(
    spark: SparkSession,
    raw_root: str,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the stored daily demand current from the load ledger (see ``start_store_refresh``)."""
    store = DemandStore(spark, store_root)
    return start_store_refresh(spark, raw_root, store, checkpoint, available_now, processing_time)
