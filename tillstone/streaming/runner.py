"""Structured Streaming runner that applies each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstone.operators.relational import create_empty_df
from tillstone.sources.scratch import scratch_scope
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Output, Outputs


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    If no ``interval`` (e.g. ``"5 minutes"``) is set, the stream processes all available files
    and stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


CATCH_UP_PACE = Pace()


@dataclass(frozen=True)
class BatchUpdate:
    """The warehouse writes and progress markers to commit for one micro-batch."""

    replace: Outputs = field(default_factory=dict)
    append: Outputs = field(default_factory=dict)
    merge: Outputs = field(default_factory=dict)
    land: Outputs = field(default_factory=dict)
    progress: Mapping[str, object] = field(default_factory=dict)


def read_landing_stream(shop: Shop, table: str, pace: Pace) -> DataFrame:
    """Read an input table's newly landed rows as a stream."""
    return shop.stream(table, maxFilesPerTrigger=str(pace.files_per_batch))


def read_or_empty(shop: Shop, table: str, schema: StructType | str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if it does not exist yet."""
    if shop.warehouse.has(table):
        return shop.warehouse.read(table)
    return create_empty_df(shop.spark, schema)


def unseen(shop: Shop, table: str, rows: DataFrame, key: str) -> Output:
    """Return the rows whose key is not yet in ``table``, as an output keyed for later lookups."""
    if shop.warehouse.has(table):
        rows = rows.join(
            shop.warehouse.read(table, only=rows.select(key)), key, "left_anti"
        )
    return Output(rows, keys=(key,))


def run_stream(
    shop: Shop,
    stream_name: str,
    rows: DataFrame,
    build_update: Callable[[DataFrame, int], BatchUpdate],
    pace: Pace,
) -> None:
    """Commit the update for each micro-batch of a stream, resuming from its checkpoint.

    The batch ID is committed together with the table writes. If Spark replays a batch after a
    restart, the stored ID shows that it was already applied, and it is skipped.
    """
    warehouse = shop.warehouse
    checkpoint_dir = f"_streams/{stream_name}"
    if warehouse.progress(stream_name) is not None and not warehouse.folder.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"{stream_name} has run on this warehouse, but its checkpoint is gone"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.progress(stream_name)
        if last_committed_id is not None and batch_id <= last_committed_id:
            return
        with scratch_scope(shop.spark):
            update = build_update(batch, batch_id)
            outputs = (update.replace, update.append, update.merge, update.land)
            warehouse.publish(
                *outputs, progress={**update.progress, stream_name: batch_id}
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", warehouse.folder.path(checkpoint_dir)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
