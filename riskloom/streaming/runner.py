"""Helpers for starting streaming queries with exactly-once writes to warehouse tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.lookup import Lookup
from riskloom.session import is_local
from riskloom.sources import storage
from riskloom.sources.warehouse import WriteStep, Table

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress reports would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()

# Warehouse subfolder for checkpoints. A stream uses its checkpoint path as the job name of its write steps.
_CHECKPOINTS_FOLDER = "checkpoints"


def _last_batch_id(table: Table, checkpoint: str, log_name: str) -> int:
    """Return a checkpoint's last started (``offsets``) or completed (``commits``) batch ID, or -1 if there is none."""
    names = storage.list_names(
        table.spark, f"{table.warehouse.root}/{checkpoint}/{log_name}"
    )
    return max((int(name) for name in names if name.isdigit()), default=-1)


def resolve_checkpoint_location(table: Table) -> str:
    """Return the warehouse-relative path of the table's checkpoint, or a new path if it has none.

    Checkpoint names are unique, and a table keeps its checkpoint when moved. Raises an error if the checkpoint is
    missing or out of sync with the table's last batch, since resuming from it would skip or reprocess input.
    """
    for job, batch_id in table.steps.items():
        if job.startswith(f"{_CHECKPOINTS_FOLDER}/"):
            if (
                not _last_batch_id(table, job, "commits")
                <= batch_id
                <= _last_batch_id(table, job, "offsets")
            ):
                raise RuntimeError(
                    f"the checkpoint {job} is missing or doesn't match batch {batch_id} of {table.name}"
                )
            return job
    # A stream interrupted during its first batch may already have written rejects, so it must be resumed.
    base_dir = f"{_CHECKPOINTS_FOLDER}/{table.name}"
    checkpoints = [
        f"{base_dir}/{name}"
        for name in storage.list_names(
            table.spark, f"{table.warehouse.root}/{base_dir}"
        )
    ]
    return next(
        (path for path in checkpoints if _last_batch_id(table, path, "commits") < 0),
        f"{base_dir}/{uuid.uuid4().hex}",
    )


def start_stream(
    stream_df: DataFrame,
    table: Table,
    write_fn: Callable[[DataFrame, WriteStep], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each micro-batch of ``stream_df`` and the step to commit it under.

    On restart, Spark replays the unfinished batch with the same input and batch ID, and tables skip steps
    they have already committed, so no data is lost or duplicated. A truncated or replaced table starts from
    scratch; see :func:`resolve_checkpoint_location`. ``trigger_interval`` is a duration such as ``"30 seconds"``;
    if omitted, the query processes all available input and stops.

    Input may be arbitrarily late, so state is never evicted. It is kept in RocksDB, on disk rather than on
    the heap, unless the session configures its own state store provider.
    """
    checkpoint = resolve_checkpoint_location(table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.short_lived_scratch(batch_df.sparkSession):
            write_fn(batch_df, WriteStep(checkpoint, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{table.warehouse.root}/{checkpoint}")
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store and is never coalesced, so the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK, _temporary_session_defaults(spark, settings):
        return writer.start()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_matching_rows(table: Table, incoming_df: DataFrame, key: str) -> DataFrame:
    """Read the table rows whose integer ``key`` appears in ``incoming_df``, without shuffling the other rows.

    Parquet statistics let the scan skip files outside the incoming key range.
    """
    key_lookup = Lookup.of(incoming_df.select(key).distinct(), [key])
    in_range = col(key).between(
        *map(lit, key_lookup.rows.agg(F.min(key), F.max(key)).first())
    )
    return table.read(
        lambda df: key_lookup.join(df.where(in_range), "left_semi").select(*df.columns)
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by ``keys``, upserting only the groups each batch updates."""

    def upsert_batch(updates_df: DataFrame, step: WriteStep) -> None:
        if table.has_taken(step):
            # The batch is already committed, but it must still be evaluated for Spark to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, keys, step)

    return start_stream(aggregated_df, table, upsert_batch, trigger_interval)
