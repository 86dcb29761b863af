"""Streaming sinks that write to a store with exactly-once semantics."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.workspace import scratch_scope

COMPACT_AFTER_BATCHES = 16


@dataclass(frozen=True)
class StoreSink:
    """Runs ``apply`` on each micro-batch in a transaction that also records the batch ID, making replays idempotent."""

    store: Store
    name: str
    apply: Callable[[Transaction, DataFrame], object]

    @property
    def _checkpoint(self) -> str:
        return f"{self.store.root}/streams/{self.name}"

    def _query_id(self) -> str:
        """Read the streaming query ID from the checkpoint metadata. Batch IDs restart at 0 for each query ID."""
        return json.loads(self.store.files.read_text(f"{self._checkpoint}/metadata"))[
            "id"
        ]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch_id_key = f"{self.name}_batch"
        query_id_key = f"{self.name}_query"
        query_id = self._query_id()
        if self.store.progress(query_id_key, query_id) != query_id:
            raise RuntimeError(
                f"{self._checkpoint} is not the checkpoint that wrote the store. Restore that one."
            )
        if batch_id <= self.store.progress(batch_id_key, -1):
            # Spark updates its state store only when a batch is evaluated, so write replays to the noop sink.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark):
            transaction = Transaction(self.store)
            self.apply(transaction, batch)
            transaction.progress |= {batch_id_key: batch_id, query_id_key: query_id}
            transaction.commit()

    def writer(self, df: DataFrame, output_mode: str = "append") -> DataStreamWriter:
        """Return a writer with no trigger set. Its checkpoint is kept in the store with the committed batch IDs."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(self)
        return writer.option("checkpointLocation", self._checkpoint)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True, eq=False)
class KeyedTable(Table):
    """A merge-on-read table with one row per key. ``merge`` maps each non-key column to its aggregate function."""

    merge: Mapping[str, str] = field(default_factory=dict)

    def merged(self, rows: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        key_columns = [name for name in self.schema.names if name not in self.merge]
        return rows.groupBy(*key_columns).agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self.merge.items()
            )
        )

    def upsert(
        self,
        transaction: Transaction,
        rows: DataFrame,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ) -> None:
        """Insert rows with new keys and merge rows with existing keys.

        Each batch writes only the keys it updates, and rows are merged on read. The table is compacted
        periodically to keep reads fast.
        """
        folders = transaction.store.folders(self)
        if len(folders) < compact_after:
            transaction.append(self, rows)
        else:
            transaction.replace(
                self,
                self.merged(
                    transaction.store.read_folders(self, folders).unionByName(rows)
                ),
            )
