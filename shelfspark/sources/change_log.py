"""Change data capture (CDC) logs and named readers that each track their own position.

While a table has a reader, every write to it also appends to ``<table>_changes``: new row versions
with ``sign`` 1, and replaced or deleted versions with -1. A sum over the table can then be
maintained incrementally by adding the signed sum of the changes. Nothing is logged for a table
without readers, so an initial bulk load is written only once.

A position is a commit number and is saved in the same commit as the reader's output. Each change is
therefore applied exactly once, even if the reader is interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.changes import SIGN
from shelfspark.operators.joins import stack
from shelfspark.schema import STAR_TABLES, Table
from shelfspark.sources.catalog import COMMIT_NO, parse_commit_number
from shelfspark.sources.warehouse import Commit, Snapshot

_READER_PREFIX = "reader "
_BACKLOG_SCHEMA = "reader string, table_name string, position long, can_follow boolean, unread_rows long"


def log_name(table: Table) -> str:
    return f"{table.name}_changes"


class Reader:
    """A named reader of the unconsumed changes in a warehouse snapshot or pending commit."""

    def __init__(self, tables: Snapshot, name: str):
        self._tables = tables
        self._mark = _READER_PREFIX + name
        self.position = (tables.mark(self._mark) or {}).get("position", 0)

    def has_seen(self, *names: str) -> bool:
        """Return whether the tables all exist and have had no writes since the reader's position."""
        all_exist = set(names) <= set(self._tables.table_names)
        return all_exist and all(
            self._tables.state(name).changed <= self.position for name in names
        )

    def can_follow(self, *tables: Table) -> bool:
        """Return whether ``changes`` covers every change to the tables since the reader's position.

        It does not if the reader is new, a table was replaced, or a write bypassed the log. The
        reader must then do a full refresh from the table.
        """
        return all(
            self.has_seen(table.name) or self._is_logged(table) for table in tables
        )

    def is_current(self, *tables: Table) -> bool:
        """Return whether the tables' rows are unchanged, even if their files were rewritten."""
        logs = set(map(log_name, tables)) & set(self._tables.table_names)
        has_unread = any(
            self._tables.state(log).written_after(self.position) for log in logs
        )
        return self.can_follow(*tables) and not has_unread

    def changes(self, table: Table) -> DataFrame:
        """Return the table's signed change rows since the reader's position."""
        if log_name(table) in self._tables.table_names:
            return self.unread(log_name(table))
        return self._tables.read(table.name).limit(0).withColumn(SIGN, F.lit(1))

    def unread(self, name: str) -> DataFrame:
        """Return the rows appended to the table ``name`` since the reader's position."""
        unread_df = self._tables.scan(name).filter(F.col(COMMIT_NO) > self.position)
        return unread_df.select(*self._tables.state(name).schema.fieldNames())

    def advance(self, commit: Commit, *subscribed_tables: Table) -> None:
        """Save the current commit as the reader's position and enable logging for the tables."""
        reader_state = {
            "position": self._tables.number,
            "follows": [table.name for table in subscribed_tables],
        }
        commit.set_mark(self._mark, reader_state)

    def retire(self, commit: Commit) -> None:
        """Unsubscribe the reader so its logs can be purged. If rerun, it starts as a new reader."""
        if self._mark not in self._tables.mark_names:
            raise ValueError(f"the warehouse has no {self._mark}")
        commit.set_mark(self._mark, {"position": 0, "follows": []})

    def _is_logged(self, table: Table) -> bool:
        log_start, log_end = _get_logged_commit_range(self._tables, table)
        return (
            0 < log_start <= self.position
            and self._tables.state(table.name).changed <= log_end
        )


def record(
    commit: Commit, table: Table, previous_commit_no: int, changes_df: DataFrame | None
) -> None:
    """Record a write in the table's change log, if the table has readers.

    ``previous_commit_no`` is the last commit that changed the table before this write.
    ``changes_df`` holds the signed rows, or is None if the write only moved rows between files.
    """
    if not _get_reader_positions(commit, table):
        return
    log_start, log_end = _get_logged_commit_range(commit, table)
    log_start = log_start if log_end >= previous_commit_no else previous_commit_no
    commit.set_mark(log_name(table), [log_start, commit.number])
    if changes_df is not None:
        commit.append(log_name(table), changes_df)


def purge_consumed_changes(commit: Commit, table: Table) -> None:
    """Drop the change log partitions that all of the table's readers have consumed."""
    if log_name(table) in commit.table_names:
        min_position = min(_get_reader_positions(commit, table), default=commit.number)
        commit.drop_partitions(
            log_name(table),
            lambda partition: parse_commit_number(partition) <= min_position,
        )


def get_reader_backlog(tables: Snapshot) -> DataFrame:
    """Return the position and unread change count for each reader and subscribed table.

    An inactive reader prevents its unread changes from being purged until it is retired.
    """
    backlog_dfs = [tables.spark.createDataFrame([], _BACKLOG_SCHEMA)]
    for mark in (name for name in tables.mark_names if name.startswith(_READER_PREFIX)):
        name = mark.removeprefix(_READER_PREFIX)
        reader = Reader(tables, name)
        for table in (t for t in STAR_TABLES if t.name in tables.mark(mark)["follows"]):
            literals = map(
                F.lit, (name, table.name, reader.position, reader.can_follow(table))
            )
            backlog_dfs.append(
                reader.changes(table)
                .select(*literals, F.count("*"))
                .toDF(*backlog_dfs[0].columns)
            )
    return stack(*backlog_dfs).orderBy("reader", "table_name")


def _get_reader_positions(tables: Snapshot, table: Table) -> list[int]:
    readers = [
        tables.mark(name)
        for name in tables.mark_names
        if name.startswith(_READER_PREFIX)
    ]
    return [reader["position"] for reader in readers if table.name in reader["follows"]]


def _get_logged_commit_range(tables: Snapshot, table: Table) -> list[int]:
    """Return the commit range that the log fully covers (start exclusive, end inclusive)."""
    return tables.mark(log_name(table)) or [0, 0]
