"""Parquet tables with a declared layout, and their append, overwrite and upsert operations.

A table supports one writer at a time. Stored rows are only ever removed by a Spark overwrite.
"""

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from raincheck.functions.dates import on_days
from raincheck.operators import merge
from raincheck.operators.projection import conform
from raincheck.schemas import Schema
from raincheck.sources import files
from raincheck.sources.feeds import read_table
from raincheck.sources.literals import create_local_dataframe

# Date partition values to select. Passing ``None`` instead of a collection selects all partitions.
Days = Collection[date | None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's location within the warehouse, schema, partitioning, keys and sort order.

    ``defaults`` are SQL expressions for columns missing from the input.
    """

    folder: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)


def distinct_days(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a date column. The result stays small regardless of row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


class Table:
    """A Parquet table in the warehouse."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.folder}"
        self._journal = f"{root}/_journal/{layout.folder}"
        self._day_column = next(
            (name for name in layout.partition_by if layout.schema[name] == "date"),
            None,
        )

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        files.make_folder(self.spark, self.path)

    def has_files(self, days: Days = None) -> bool:
        """Return whether the table, or any of the given date partitions, has been written to."""
        return files.exists(
            self.spark, f"{self.path}/[^_.]*" if days is None else self._folders(days)
        )

    def read(self, days: Days = None) -> DataFrame:
        """Read the table, returning no rows if it is missing. With ``days``, list only those partitions.

        If a rewrite was interrupted while replacing files, its partitions are read from the journal.
        """
        paths = files.glob_paths(self.spark, self._folders(days))
        df = read_table(
            self.spark, paths, self.layout.schema, basePath=self.path
        ).select(*self.layout.schema)
        for entry in self._open_entries():
            pending_df = self._entry_rows(entry)
            if not self._day_column:
                return pending_df
            is_stale = on_days(
                self._day_column, self.days_of(pending_df) | self._emptied_days(entry)
            )
            df = df.filter(~F.coalesce(is_stale, F.lit(False))).union(
                pending_df.filter(on_days(self._day_column, days))
            )
        return df

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partitions on or after ``start_date``, without listing the files of earlier ones."""
        if self._open_entries():
            return self.read().filter(F.col(self._day_column) >= start_date)
        days = map(
            self._day_in,
            files.glob_paths(self.spark, f"{self.path}/{self._day_column}=*"),
        )
        return self.read([day for day in days if day and day >= start_date])

    def day_versions(self) -> dict[date | None, str]:
        """Return a hash of each date partition's file names, which changes on every write to that partition."""
        digests = defaultdict(hashlib.sha256)
        for path in sorted(self.read().inputFiles()):
            partition_path, _, file_name = path.rpartition("/")
            digests[self._day_in(partition_path)].update(file_name.encode())
        return {day: digest.hexdigest() for day, digest in digests.items()}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, applying defaults for missing ones."""
        return conform(df, self.layout.schema, self.layout.defaults)

    def rows_of(self, records: Iterable[Sequence]) -> DataFrame:
        """Create a small DataFrame with the table schema from tuples in column order."""
        return create_local_dataframe(self.spark, self.layout.schema, records).coalesce(
            1
        )

    def days_of(self, df: DataFrame) -> set[date | None]:
        """Return the date partitions that the rows of ``df`` belong to."""
        return distinct_days(self.conform(df), self._day_column)

    def append(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Append rows by column name, keeping existing files. For ``gathered``, see ``replace_partitions``."""
        self.recover()
        self._write(self.conform(df), "append", gathered=gathered)

    def append_new(self, df: DataFrame, keys: Sequence[str] | None = None) -> None:
        """Append only rows whose key is not in the table, so rerunning or resuming a load is idempotent.

        A key must always map to the same partition. Key comparison is null-safe.
        """
        df = self.conform(df)
        self.recover()
        if self.has_files():
            join_key = F.struct(*(keys or self.layout.keys)).alias("_key")
            existing_keys_df = (
                self.read(self.days_of(df) if self._day_column else None)
                .select(join_key)
                .distinct()
            )
            df = (
                df.select("*", join_key)
                .join(existing_keys_df, "_key", "left_anti")
                .drop("_key")
            )
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite only the partitions present in ``df``. Empty input is a no-op.

        Set ``gathered`` to skip the shuffle when ``df`` is already clustered so that each task writes few partitions.
        """
        self.recover()
        self._write(self.conform(df), "overwrite", gathered=gathered)

    def replace_partition(self, value: str | date, df: DataFrame) -> None:
        """Overwrite one partition, even if ``df`` is empty. ``df`` must not be derived from that partition."""
        self.recover()
        self._overwrite_partition(value, self.conform(df))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be derived from it."""
        self.recover()
        self._write(self.conform(df), "overwrite", "static")

    def empty_days(self, days: Collection[date]) -> None:
        """Truncate the given date partitions, if they exist, by overwriting each with a zero-row file."""
        self.recover()
        self._empty(days)

    def upsert(
        self,
        df: DataFrame,
        on_match: merge.OnMatch,
        days: Days = None,
        *,
        grouped: bool = False,
    ) -> None:
        """Insert or update rows by key. Fails without changing the table if ``df`` has duplicate keys.

        Set ``grouped`` to skip the uniqueness check when ``df`` is already grouped by key. ``days`` must
        cover the input rows and the existing rows they match. Other partitions are not read or written.
        """
        keys = self.layout.keys
        df = self.conform(df if grouped else merge.require_unique(df, keys))
        self.recover()
        if self.has_files(days):
            day_can_change = self._day_column not in (None, *keys)
            self.rewrite(
                lambda target_df: merge.upsert(target_df, df, keys, on_match),
                days,
                shrinks=day_can_change,
            )
        else:
            self._write(self._confined(df, days), "overwrite")

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Days = None,
        *,
        shrinks: bool = False,
    ) -> None:
        """Rewrite the ``days`` partitions by applying ``transform``. Set ``shrinks`` if it may empty a partition.

        Overwriting files is not atomic, and the old files are the only copy of the retained rows,
        so the result is written to a journal entry first. If the job is interrupted after that, the
        next write to the table replays the entry.
        """
        self.recover()
        entry = f"{self._journal}/{uuid.uuid4().hex}"
        existing_df = self.read(days)
        result_df = self._confined(self.conform(transform(existing_df)), days)
        if shrinks:
            day_has_rows = on_days(
                self._day_column, self._write_noting_days(result_df, f"{entry}/rows")
            )
            for day in self.days_of(
                existing_df.filter(~F.coalesce(day_has_rows, F.lit(False)))
            ):
                files.touch(
                    self.spark,
                    f"{entry}/emptied/{self._day_column}={_partition_name(day)}",
                )
        else:
            result_df.write.parquet(f"{entry}/rows")
        files.touch(self.spark, f"{entry}/ready")

        self._apply(entry)
        # Delete the ready marker first so that a partially deleted entry is never replayed.
        for cleanup_path in (f"{entry}/ready", entry):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def recover(self) -> None:
        """Replay pending journal entries to complete an interrupted rewrite. Runs before every write."""
        for entry in self._open_entries():
            self._apply(entry)
            files.touch(self.spark, f"{entry}/applied")

    def _open_entries(self) -> list[str]:
        entries = (
            marker.removesuffix("/ready")
            for marker in files.glob_paths(self.spark, f"{self._journal}/*/ready")
        )
        return [
            entry
            for entry in entries
            if not files.exists(self.spark, f"{entry}/applied")
        ]

    def _apply(self, entry: str) -> None:
        self._write(self._entry_rows(entry), "overwrite")
        self._empty(self._emptied_days(entry))

    def _folders(self, days: Days) -> str:
        if days is None:
            return self.path
        return f"{self.path}/{self._day_column}={files.glob_any_of(map(_partition_name, days))}"

    def _day_in(self, partition_path: str) -> date | None:
        value = partition_path.rpartition(f"/{self._day_column}=")[2]
        return None if value == _NULL_PARTITION else date.fromisoformat(value)

    def _confined(self, df: DataFrame, days: Days) -> DataFrame:
        """Fail on any row outside ``days``, since it would overwrite a partition that was not read."""
        if days is None:
            return df
        day = F.col(self._day_column)
        message = F.concat_ws(
            " ", F.lit("row outside the days being written:"), day.cast("string")
        )
        validated_day = F.when(on_days(self._day_column, days), day).otherwise(
            F.raise_error(message)
        )
        return df.withColumn(self._day_column, validated_day)

    def _write_noting_days(self, df: DataFrame, path: str) -> set[date | None]:
        """Write ``df`` to a new directory and return its partition dates without reading it back."""
        observation = Observation()
        day = F.col(self._day_column)
        date_strings = F.collect_set(day).cast("array<string>")
        null_count = F.count_if(day.isNull())
        df.observe(
            observation, date_strings.alias("names"), null_count.alias("undated")
        ).write.parquet(path)
        days = set(map(date.fromisoformat, observation.get["names"]))
        return days | {None} if observation.get["undated"] else days

    def _entry_rows(self, entry: str) -> DataFrame:
        return read_table(self.spark, f"{entry}/rows", self.layout.schema)

    def _emptied_days(self, entry: str) -> set[date | None]:
        return set(
            map(self._day_in, files.glob_paths(self.spark, f"{entry}/emptied/*"))
        )

    def _empty(self, days: Collection[date | None]) -> None:
        for day in days:
            if self.has_files([day]):
                self._overwrite_partition(day, self.rows_of([]))

    def _overwrite_partition(self, value: str | date | None, df: DataFrame) -> None:
        """Write directly to the partition directory, since dynamic overwrite skips partitions with no input rows."""
        (column,) = self.layout.partition_by
        df.drop(column).write.mode("overwrite").parquet(
            f"{self.path}/{column}={_partition_name(value)}"
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "dynamic",
        *,
        gathered: bool = False,
    ) -> None:
        layout = self.layout
        if self._day_column or layout.sort_by:
            # Rebalancing yields few files per partition and, unlike repartitioning, splits skewed partitions.
            df = df if gathered else df.hint("rebalance", *layout.partition_by)
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*layout.partition_by).parquet(self.path)


def _partition_name(value: str | date | None) -> str:
    """Format a partition value for a directory name, rejecting special characters to prevent path traversal."""
    name = _NULL_PARTITION if value is None else str(value)
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain name for a partition")
    return name
