"""Shared streaming utilities: file sources, triggers and exactly-once aggregate merges."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from raincheck import schemas
from raincheck.sources import files
from raincheck.sources.scratch import cached
from raincheck.sources.table import Days, Table
from raincheck.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to a warehouse.

    With a trigger ``interval`` such as ``"5 minutes"``, queries run until stopped. Otherwise they process
    the available data and terminate, which suits scheduled runs. ``fixed_time`` overrides the wall clock.
    """

    warehouse: Warehouse
    interval: str | None = None
    max_files_per_batch: int | None = None
    fixed_time: datetime | None = None

    def now(self) -> datetime:
        """Return the processing timestamp for a micro-batch's rows."""
        return self.fixed_time or datetime.now(UTC)

    def arrivals(self, path: str, schema: schemas.Schema) -> DataFrame:
        """Read a directory of incoming Parquet files as a stream."""
        spark = self.warehouse.spark
        files.make_folder(spark, path)
        reader = spark.readStream.schema(schemas.to_ddl(schema))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(path)

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a stream that calls ``process_batch`` with each micro-batch and its batch ID."""
        return self._start(name, df.writeStream.foreachBatch(process_batch))

    def append_to(self, name: str, df: DataFrame, table: Table) -> StreamingQuery:
        """Append a stream to ``table`` as its only writer. Spark's file sink log ensures exactly-once output."""
        writer = (
            table.conform(df).writeStream.format("parquet").option("path", table.path)
        )
        return self._start(name, writer.partitionBy(*table.layout.partition_by))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.warehouse.stream_checkpoint(name))
            .trigger(**trigger)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def merge_partial_aggregates(
    table: Table,
    partials_df: DataFrame,
    batch_id: int,
    merge_funcs: Mapping[str, Callable[[Column, Column], Column]],
    days: Days = None,
) -> None:
    """Merge a micro-batch's partial aggregates, one row per key, into ``table``.

    Each row records the ID of the last batch merged into it, so replaying a batch is idempotent.
    Pass ``days``, if known, to avoid caching and scanning the input for its date partitions.
    """

    def on_match(old: Column, new: Column) -> dict[str, Column]:
        merged = {
            name: func(old[name], new[name]) for name, func in merge_funcs.items()
        } | {"batch": new["batch"]}
        return {
            name: F.when(old["batch"] < batch_id, value).otherwise(old[name])
            for name, value in merged.items()
        }

    updates_df = partials_df.withColumn("batch", F.lit(batch_id))
    if days is not None:
        table.upsert(updates_df, on_match, days, grouped=True)
        return
    with cached(updates_df):
        if days := table.days_of(updates_df):
            table.upsert(updates_df, on_match, days, grouped=True)
