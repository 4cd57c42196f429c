"""Queries that replay the input tables through the streaming jobs.

Rows are written unchanged to a landing directory, in batches split by arrival time at the ``cuts`` timestamps.
The stream starts after each batch and stops once caught up, so every run after the first is a restart.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck import schemas
from raincheck.functions.dates import timestamp_literal
from raincheck.jobs.weather_rollup import upsert_weather_days
from raincheck.operators.projection import conform, union_by_name
from raincheck.plans.sales import with_sale_date
from raincheck.queries.period import NOW, WEEK_AGO
from raincheck.sources.feeds import Feeds, read_input
from raincheck.sources.warehouse import Warehouse
from raincheck.streaming import alerts, sales, weather
from raincheck.streaming.runner import StreamRunner, await_queries

Cutoffs = Sequence[datetime]
_ARRIVAL_COLUMNS = {
    "receipt_lines": "imported_at",
    "weather_raw": "ingested_at",
    "etl_log": "log_timestamp",
}


def stream_weather_staging(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Run the weather staging stream and return the parsed, deduplicated readings."""
    warehouse = Warehouse.scratch(spark)
    _replay_stream(warehouse, data_dir, cuts, weather.start_staging, ["weather_raw"])
    return warehouse.staged_weather.read().select(
        *weather.PAYLOAD_DEDUP_KEY, *schemas.READINGS
    )


def stream_weather_daily(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Run the rollup stream and return the daily weather, counting duplicate payloads once."""
    warehouse = Warehouse.scratch(spark)
    _replay_stream(
        warehouse,
        data_dir,
        cuts,
        weather.start_daily_rollup,
        ["weather_raw"],
        Feeds.from_folder(spark, data_dir),
    )
    return conform(warehouse.weather_daily.read(), schemas.WEATHER_DAILY)


def stream_sales_cleaning(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Run the cleaning stream and return daily counts and amounts of cleaned and quarantined lines."""
    warehouse = Warehouse.scratch(spark)
    _replay_stream(warehouse, data_dir, cuts, sales.start_cleaning, ["receipt_lines"])
    cleaned_df = warehouse.live_sales.read().withColumn("destination", F.lit("cleaned"))
    rejected_df = warehouse.live_rejected_sales.read().withColumn(
        "destination", F.lit("quarantine")
    )
    return (
        union_by_name(cleaned_df, with_sale_date(rejected_df))
        .groupBy("destination", "sale_date")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_amount").cast(schemas.MONEY).alias("total_amount"),
        )
    )


def stream_sales_mart(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Stream receipt lines into the mart and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    upsert_weather_days(warehouse, feeds.weather_raw, feeds.city_aliases, NOW)
    _replay_stream(
        warehouse, data_dir, cuts, sales.start_mart, ["receipt_lines"], feeds
    )
    return warehouse.mart.read().select(*schemas.MART)


def stream_hourly_sales_weather(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Return hourly sales and temperature per city from the sales and weather streams."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    _replay_stream(
        warehouse,
        data_dir,
        cuts,
        sales.start_hourly,
        ["receipt_lines", "weather_raw"],
        feeds,
    )
    return sales.hours_with_sales(warehouse)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Return the five-minute sliding windows in which a DAG had task failures."""
    warehouse = Warehouse.scratch(spark)
    _replay_stream(warehouse, data_dir, cuts, alerts.start_failure_alerts, ["etl_log"])
    return warehouse.failure_alerts.read().drop("batch", "day")


def stream_ingestion_silences(
    spark: SparkSession, data_dir: str, *, cuts: Cutoffs = (WEEK_AGO,)
) -> DataFrame:
    """Return the closed and ongoing gaps of over 25 hours in which a DAG processed no rows."""
    warehouse = Warehouse.scratch(spark)
    _replay_stream(warehouse, data_dir, cuts, alerts.start_silence_watch, ["etl_log"])
    return warehouse.silences.read().drop("day")


def _replay_stream(
    warehouse: Warehouse,
    data_dir: str,
    cutoffs: Cutoffs,
    start_stream: Callable[..., StreamingQuery | tuple[StreamingQuery, ...]],
    table_names: Sequence[str],
    *static_inputs: Feeds,
) -> None:
    runner = StreamRunner(warehouse, fixed_time=NOW)
    landing_dirs = {name: f"{warehouse.root}/landing/{name}" for name in table_names}
    for batch_start, batch_end in zip([None, *cutoffs], [*cutoffs, None], strict=True):
        for name, landing_dir in landing_dirs.items():
            batch_df = read_input(warehouse.spark, data_dir, name)
            arrival_time = F.col(_ARRIVAL_COLUMNS[name])
            if batch_start:
                batch_df = batch_df.filter(
                    arrival_time >= timestamp_literal(batch_start)
                )
            if batch_end:
                batch_df = batch_df.filter(arrival_time < timestamp_literal(batch_end))
            batch_df.write.mode("append").parquet(landing_dir)
        queries = start_stream(runner, *landing_dirs.values(), *static_inputs)
        await_queries(*(queries if isinstance(queries, tuple) else [queries]))
