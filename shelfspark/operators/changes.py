"""Row-level change sets that can be applied to a table, logged and reported."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import broadcast_if_small
from shelfspark.operators.lookups import narrowed_to, without_keys
from shelfspark.schema import Table
from shelfspark.scratch import materialize_counted, materialize_with_metrics

SIGN = "sign"


class Changes:
    """A set of inserts, updates and deletes for one table.

    ``rows`` holds each changed row's ``old`` and ``new`` version as structs, null where absent.
    ``count`` is the number of changes, and ``withdrawn`` the number of updates and deletes. For a
    table with a date column, ``months_left`` lists the months of the old versions, and ``months``
    those of both old and new versions.
    """

    def __init__(self, table: Table, versions: DataFrame):
        day_column = table.day_column
        month_aggs = {
            v: F.collect_set(F.trunc(f"{v}.{day_column}", "month"))
            for v in ("old", "new")
            if day_column
        }
        self.table = table
        self.rows, metrics = materialize_with_metrics(
            versions.select("old", "new").filter(
                ~F.col("old").eqNullSafe(F.col("new"))
            ),
            count=F.count("*"),
            withdrawn=F.count("old"),
            **month_aggs,
        )
        self.count: int = metrics["count"]
        self.withdrawn: int = metrics["withdrawn"]
        self.months_left: list[date] = metrics.get("old", [])
        self.months: list[date] = sorted({*self.months_left, *metrics.get("new", [])})

    @classmethod
    def between(
        cls, table: Table, before: DataFrame, after: DataFrame, *keys: str
    ) -> Changes:
        """Diff the ``before`` and ``after`` snapshots, joined on unique ``keys``."""
        old = before.select(*keys, row_struct(table).alias("old"))
        new = after.select(*keys, row_struct(table).alias("new"))
        return cls(table, old.join(new, list(keys), "full"))

    @classmethod
    def removal(cls, table: Table, df: DataFrame) -> Changes:
        null_row = F.lit(None).cast(table.schema)
        return cls(
            table, df.select(row_struct(table).alias("old"), null_row.alias("new"))
        )

    @classmethod
    def upsert(cls, table: Table, stored: DataFrame, incoming: DataFrame) -> Changes:
        """Compute the changes from upserting ``incoming``, which must be unique on the first key.

        Rows identical to a stored row are skipped. An updated row keeps its ``created_timestamp``
        and gets a new ``updated_timestamp``, if the table has those columns.
        """
        key = table.keys[0]
        input_columns = table.supplied_columns
        old = F.col("old")
        incoming, incoming_count = materialize_counted(incoming.select(*input_columns))
        matches = narrowed_to(stored, incoming, incoming_count, key)
        joined = incoming.join(
            matches.select(key, row_struct(table).alias("old")), key, "left"
        )
        is_unchanged = F.struct(*input_columns).eqNullSafe(
            F.struct(*(old[c].alias(c) for c in input_columns))
        )
        now = F.localtimestamp()
        audit_columns = {"updated_timestamp": F.when(old.isNotNull(), now)}
        if "created_timestamp" in table.schema.fieldNames():
            created_at = F.when(old.isNull(), now).otherwise(old["created_timestamp"])
            audit_columns["created_timestamp"] = created_at
        changed = joined.filter(~is_unchanged).withColumns(audit_columns)
        return cls(table, changed.withColumn("new", row_struct(table)))

    def new_rows(self) -> DataFrame:
        return self._versions("new")

    def signed(self) -> DataFrame:
        """Return new row versions with ``sign`` 1 and old row versions with ``sign`` -1."""
        retractions = self._versions("old").withColumn(SIGN, F.lit(-1))
        return self.new_rows().withColumn(SIGN, F.lit(1)).unionByName(retractions)

    def untouched(self, stored: DataFrame) -> DataFrame:
        """Return the rows of ``stored`` that are neither updated nor deleted."""
        return without_keys(
            stored, self._versions("old"), self.withdrawn, self.table.keys[0]
        )

    def with_actions(self, merged: DataFrame) -> DataFrame:
        """Return the supplied columns of the merged table, plus each row's ``action``."""
        key = self.table.keys[0]
        actions = self.rows.select(F.col("new")[key].alias(key), change_type())
        joined = merged.join(broadcast_if_small(actions, self.count), key, "left")
        action = F.coalesce("action", F.lit("unchanged")).alias("action")
        return joined.select(*self.table.supplied_columns, action)

    def _versions(self, version: str) -> DataFrame:
        return self.rows.filter(F.col(version).isNotNull()).select(f"{version}.*")


def row_struct(table: Table) -> Column:
    return F.struct(*table.schema.fieldNames()).cast(table.schema)


def change_type() -> Column:
    """Classify each row of ``Changes.rows`` as inserted, deleted or updated."""
    action = F.when(F.col("old").isNull(), "inserted").when(
        F.col("new").isNull(), "deleted"
    )
    return action.otherwise("updated").alias("action")
