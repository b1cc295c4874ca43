"""Crash-safe tables stored as plain Parquet and updated incrementally in batches.

Each table assumes a single writer. Data is committed by writing an empty marker file, so a
partially written batch is never read and can safely be retried.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteladder.operators.joins import skew_join
from quoteladder.operators.ranking import last_per_group
from quoteladder.sources import folders
from quoteladder.sources.partitioned import write_partitioned
from quoteladder.sources.schemas import empty_table


def _validate_batch_name(batch: str | int) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(batch)):
        raise ValueError(
            f"a batch name may hold only letters, digits and _.- but is {batch!r}"
        )
    return str(batch)


class CommitLog:
    """A log of committed batches, stored as one marker file per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def __contains__(self, batch: str | int) -> bool:
        return folders.exists(
            self._spark, f"{self._path}/{_validate_batch_name(batch)}"
        )

    def add(self, batch: str | int) -> None:
        """Mark a batch as committed."""
        folders.touch(self._spark, f"{self._path}/{_validate_batch_name(batch)}")

    def names(self) -> list[str]:
        """Return the names of all committed batches."""
        markers = folders.glob_paths(self._spark, f"{self._path}/*")
        return [marker.rpartition("/")[2] for marker in markers]


class BatchLog:
    """An append-only table with one directory per batch, each optionally partitioned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._finished = CommitLog(spark, f"{path}/_finished")

    def append(self, batch: str | int, rows: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and read it back from the table."""
        if batch not in self._finished:
            rows = rows.selectExpr(*self._schema.names)
            batch_dir = f"{self._path}/batch={batch}"
            if self._partition_by:
                write_partitioned(rows, batch_dir, self._partition_by, "overwrite")
            else:
                rows.write.mode("overwrite").parquet(batch_dir)
            self._finished.add(batch)
        return self._read([str(batch)])

    def append_files(self, batch: str | int, source: str) -> DataFrame:
        """Append existing Parquet files as a batch by moving their directory into the table.

        ``source`` must have a batch's layout and be on the table's file system; if missing, it is
        treated as empty. Rows are copied only if an interrupted attempt left files to overwrite.
        """
        if not folders.exists(self._spark, source):
            return self.append(batch, empty_table(self._spark, self._schema))
        rows = self._spark.read.schema(self._schema).parquet(source)
        if not folders.exists(
            self._spark,
            batch_dir := f"{self._path}/batch={_validate_batch_name(batch)}",
        ):
            folders.move(self._spark, source, batch_dir)
            self._finished.add(batch)
        return self.append(batch, rows)

    def read(self, ignoring: Collection[str] = ()) -> DataFrame:
        """Read all committed batches except those in ``ignoring``."""
        return self._read(
            [batch for batch in self._finished.names() if batch not in ignoring]
        )

    def partitions(self, ignoring: Collection[str] = ()) -> set[str]:
        """Return the committed batches' partition values as strings, using only directory names."""
        batches = set(self._finished.names()).difference(ignoring)
        batch_partitions = (
            [segment.partition("=")[2] for segment in path.split("/")[-2:]]
            for path in folders.glob_paths(self._spark, f"{self._path}/batch=*/*=*")
        )
        return {value for batch, value in batch_partitions if batch in batches}

    def _read(self, batches: list[str]) -> DataFrame:
        if not batches:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        rows = reader.parquet(*(f"{self._path}/batch={batch}" for batch in batches))
        return rows.selectExpr(*self._schema.names)


class _Revision(NamedTuple):
    number: int
    batch: str
    # Start of the date range that this revision overwrites, or None if it only appends rows.
    since: date | None
    folder: str


class Snapshot:
    """A versioned table in which a batch's rows may be derived from the rows they replace.

    A batch replaces the whole table or, given a date column as its ``timeline``, only the rows from
    a given date onward; null dates sort last. Each revision is written to a directory that neither
    of the last two table versions references. Old files are thus eventually overwritten without a
    cleanup step, and a reader is unaffected by the next two batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        timeline: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._timeline = timeline

    def read(
        self,
        since: date = date.min,
        reconcile: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest committed version, optionally only the rows on or after ``since``.

        ``reconcile`` is applied if the rows come from more than one revision.
        """
        revision_dfs = []
        for revision, until in _active_revisions(self._revisions(), since):
            rows = self._spark.read.schema(self._schema).parquet(
                f"{self._path}/{revision.folder}"
            )
            revision_dfs.append(
                rows if until is None else rows.filter(F.col(self._timeline) < until)
            )
        if not revision_dfs:
            return empty_table(self._spark, self._schema)
        table = reduce(DataFrame.union, revision_dfs)
        if reconcile and len(revision_dfs) > 1:
            table = reconcile(table)
        if since == date.min:
            return table
        return table.filter(F.isnull(self._timeline) | (F.col(self._timeline) >= since))

    def is_from(self, batch: str | int) -> bool:
        """Return whether this batch wrote the latest committed revision."""
        return any(revision.batch == str(batch) for revision in self._revisions()[:1])

    def pieces(self) -> int:
        """Return the number of active revisions that make up the table."""
        return len(list(_active_revisions(self._revisions(), date.min)))

    def add(self, batch: str | int, rows: DataFrame) -> None:
        """Append the rows as a new revision."""
        self._write(batch, rows, since=None)

    def replace(
        self, batch: str | int, rows: DataFrame, since: date = date.min
    ) -> None:
        """Replace the data that ``read(since)`` returns with ``rows``."""
        self._write(batch, rows, since)

    def _write(self, batch: str | int, rows: DataFrame, since: date | None) -> None:
        revisions = self._revisions()
        in_use = {
            rev.folder
            for offset in (0, 1)
            for rev, _ in _active_revisions(revisions[offset:], date.min)
        }
        folder = next(
            name for slot in count() if (name := f"turn-{slot}") not in in_use
        )
        number = revisions[0].number + 1 if revisions else 0
        marker = f"_revision+{number}+{_validate_batch_name(batch)}+{since or ''}"
        writer = rows.selectExpr(*self._schema.names).write.mode("overwrite")
        writer.parquet(f"{self._path}/{folder}")
        folders.touch(self._spark, f"{self._path}/{folder}/{marker}")

    def _revisions(self) -> list[_Revision]:
        """Return the committed revisions, newest first."""
        revisions = []
        for marker in folders.glob_paths(
            self._spark, f"{self._path}/turn-*/_revision*"
        ):
            folder, marker_name = marker.split("/")[-2:]
            _, number, batch, since_str = marker_name.split("+")
            since = date.fromisoformat(since_str) if since_str else None
            revisions.append(_Revision(int(number), batch, since, folder))
        return sorted(revisions, reverse=True)


class LatestRows:
    """A merge-on-read table of the row with the greatest ``order`` values per key, across batches.

    A batch writes only its own rows, and reads deduplicate by key. Once the table has
    ``most_pieces`` active revisions, the next batch compacts them into one. Merging is idempotent.
    """

    def __init__(
        self,
        table: Snapshot,
        keys: Sequence[str],
        order: Sequence[str],
        most_pieces: int = 12,
    ):
        self._table = table
        self._keys = keys
        self._winners = partial(last_per_group, keys=keys, order=order)
        self._most_pieces = most_pieces

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the keys in ``key_filter``."""
        rows = self._table.read()
        if key_filter is not None:
            rows = skew_join(
                rows, key_filter.select(*self._keys).distinct(), self._keys, "semi"
            )
        return self._winners(rows)

    def is_from(self, batch: str | int) -> bool:
        """Return whether this batch was the last to be merged."""
        return self._table.is_from(batch)

    def merge(self, batch: str | int, rows: DataFrame) -> None:
        """Upsert a batch, compacting the table if it has reached the revision limit."""
        if self._table.pieces() < self._most_pieces:
            self._table.add(batch, self._winners(rows))
        else:
            self._table.replace(
                batch, self._winners(self._table.read().unionByName(rows))
            )


def _active_revisions(
    revisions: list[_Revision], since: date
) -> Iterator[tuple[_Revision, date | None]]:
    """Yield each revision active on or after ``since``, with its exclusive end date or None."""
    until = None
    for revision in revisions:
        if until is None or max(revision.since or since, since) < until:
            yield revision, until
            until = revision.since or until
