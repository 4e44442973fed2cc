"""Streaming sinks: an ``availableNow`` query runner and a keyed table that supports upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chartmill.operators.cleaning import latest_by_key
from chartmill.sources.warehouse import Warehouse

# These streams accept arbitrarily late data, so their state is stored in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def catch_up(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass a stream's new and updated rows to ``process_batch`` until all available data is processed.

    The checkpoint is stored in the warehouse under the table's name. After a restart, the last micro-batch
    may be replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    conf = stream_df.sparkSession.conf
    defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        query = writer.start(checkpointLocation=warehouse.progress_folder(table))
    finally:
        # The query copies the session config on start, so the defaults can be unset now.
        for key in defaults:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    Each batch is appended to the changelog ``<name>_changes`` with its batch ID, and the view ``<name>`` returns
    the row from the latest batch for each key. The changelog is periodically compacted to those rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        like: DataFrame,
        compact_every: int = 16,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = keys
        self.compact_every = compact_every
        self._changes = f"{name}_changes"
        warehouse.create_if_absent(self._changes, self._numbered(like, 0))
        ranked_sql = (
            f"SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY batch_no DESC) AS age "
            f"FROM {warehouse.register(self._changes)}"
        )
        latest_sql = (
            f"SELECT * EXCEPT (batch_no, age) FROM ({ranked_sql}) WHERE age = 1"
        )
        warehouse.create_view(
            name, latest_sql, f"The current row for each {' and '.join(keys)}."
        )

    @staticmethod
    def _numbered(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_no", lit(batch_id).cast("bigint"))

    def _current(self) -> DataFrame:
        return latest_by_key(self.warehouse.read(self._changes), self.keys, "batch_no")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Replaying a batch is idempotent, as its rows are deduplicated on read."""
        self.warehouse.append(self._changes, self._numbered(df, batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            self.warehouse.replace(self._changes, self._current())

    def read(self) -> DataFrame:
        return self._current().drop("batch_no")


def upsert_stream(
    warehouse: Warehouse, name: str, keys: Sequence[str], updates: DataFrame
) -> DataFrame:
    """Upsert all available rows from a stream of updates into a keyed table, and return the table."""
    table = KeyedTable(warehouse, name, keys, like=updates)
    catch_up(warehouse, name, updates, table.upsert)
    return table.read()
