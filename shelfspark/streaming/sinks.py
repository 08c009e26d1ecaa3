"""Streaming sinks that update warehouse tables with exactly-once semantics across restarts.

Per-key state is kept in Spark's state store. Each micro-batch emits only the updated keys, and its
deltas are merged into the affected partitions. The cost of a micro-batch therefore depends on its
size rather than on the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.measures import sum_if
from shelfspark.operators.joins import stack
from shelfspark.scratch import materialize, materialize_with_metrics
from shelfspark.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "part"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process every file that has arrived so far, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def with_state(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Union each micro-batch's input rows with one ``is_state`` row per updated key.

    The state row holds the key's running aggregates and row count (``rows_so_far``). Subtracting
    the micro-batch's input rows from it gives the previous state, which Spark doesn't expose.
    """
    state = stream.groupBy(*keys).agg(F.count("*").alias("rows_so_far"), *aggregates)
    state = state.withColumn("is_state", F.lit(True))
    return stack(stream.withColumn("is_state", F.lit(False)), state)


def is_new_key() -> Column:
    """Return a per-key aggregate that is true if the key is new in this ``with_state`` batch."""
    return sum_if(F.col("is_state"), "rows_so_far") == F.count_if(~F.col("is_state"))


def month_number(date_col: str) -> Column:
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))


@dataclass(frozen=True)
class IncrementalTable:
    """A table maintained incrementally from a stream in update output mode.

    ``changes`` computes a micro-batch's deltas, ``part`` gives each row's partition number, and
    ``combine`` computes the updated rows from the union of the existing rows and the deltas.
    """

    name: str
    changes: Transform
    part: Column
    combine: Transform

    def writer(self, stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        """Build the stream writer, creating the table if it doesn't exist.

        The checkpoint is stored with the table so that neither can be reused without the other.
        """
        if self.name not in warehouse.table_names:
            empty_df = warehouse.spark.read.schema(stream.schema).parquet()
            schema = self.combine(self.changes(empty_df)).schema
            warehouse.create_missing(
                {self.name: schema}, partition_by=(_PARTITION_COLUMN, "int")
            )
        checkpoint = f"{warehouse.root}/_checkpoints/{self.name}"
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(partial(self._apply, warehouse))

    def _apply(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch atomically with its ID so that replayed batches are skipped."""
        # Materialize even a replayed batch: Spark only advances its state by computing the batch.
        batch = materialize(batch)
        if batch_id < (warehouse.mark(self.name) or 0):
            return
        deltas, metrics = materialize_with_metrics(
            self.changes(batch).withColumn(_PARTITION_COLUMN, self.part),
            parts=F.collect_set(_PARTITION_COLUMN),
        )
        union_df = stack(
            warehouse.table(self.name).filter(
                F.col(_PARTITION_COLUMN).isin(metrics["parts"])
            ),
            deltas,
        )
        with warehouse.commit() as commit:
            merged_df = self.combine(union_df).withColumn(_PARTITION_COLUMN, self.part)
            commit.replace_partitions(self.name, merged_df, metrics["parts"])
            commit.set_mark(self.name, batch_id + 1)
