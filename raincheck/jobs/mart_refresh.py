"""Full and incremental refreshes of the mart."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import as_utc, timestamp_literal
from raincheck.jobs.weather_rollup import upsert_weather_days
from raincheck.operators.merge import take, update
from raincheck.plans import mart
from raincheck.sources.feeds import Feeds
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.table import Days, distinct_days
from raincheck.sources.warehouse import Warehouse

MART_NAME = "mart.daily_sales_weather"

# Upserts never update these columns, so a row keeps its originally published city and store names.
_IDENTITY_COLUMNS = ("report_date", "store_id", "city_id", "city_name", "store_name")
_METRIC_COLUMNS = [name for name in schemas.MART if name not in _IDENTITY_COLUMNS]
# Small enough that summing half a trillion rows per day does not overflow a long.
_CHECKSUM_MODULUS = 2**24


class RefreshResult(NamedTuple):
    """The refreshed table and the number of rows inserted or updated."""

    table_name: str
    rows_affected: int


def upsert_mart(
    warehouse: Warehouse, updates: DataFrame, now: datetime, days: Days = None
) -> None:
    """Upsert complete mart rows for ``days``. All metrics are overwritten, even with nulls."""
    warehouse.mart.upsert(
        _with_audit_timestamps(updates, now),
        take(*_METRIC_COLUMNS, "etl_updated_at"),
        days,
    )


def publish_days(
    warehouse: Warehouse,
    lines: DataFrame,
    feeds: Feeds,
    now: datetime,
    days: Days = None,
) -> None:
    """Build and upsert the mart rows for ``days`` from their sales lines and stored daily weather."""
    tune_shuffle_partitions(lines)
    updates = mart.daily_sales_weather(
        lines, feeds.stores, feeds.products, warehouse.weather_daily.read(days)
    )
    upsert_mart(warehouse, updates, now, days)


def delete_stale_mart_rows(warehouse: Warehouse, lines: DataFrame, days: Days) -> None:
    """Delete the mart rows of reloaded ``days`` that no longer have sales lines. An upsert would keep them."""
    table = warehouse.mart
    table.recover()
    if not table.has_files(days):
        return
    source_keys = mart.prepare_sales_lines(lines).select(*mart.STORE_DAY_KEY).distinct()
    if stale_days := distinct_days(
        table.read(days).join(source_keys, mart.STORE_DAY_KEY, "left_anti"),
        "report_date",
    ):
        table.rewrite(
            lambda target: target.join(source_keys, mart.STORE_DAY_KEY, "left_semi"),
            stale_days,
            shrinks=True,
        )


def refresh_sales_only(
    warehouse: Warehouse,
    lines: DataFrame,
    feeds: Feeds,
    now: datetime,
    days: Days = None,
) -> None:
    """Run the nightly refresh for both active and inactive stores, without weather.

    New store-day rows are inserted. For existing rows, only sales and the transaction count are updated.
    """
    updates = mart.daily_store_sales(
        tune_shuffle_partitions(lines), feeds.stores, feeds.products
    )
    warehouse.mart.upsert(
        _with_audit_timestamps(updates, now),
        take("total_sales", "total_transactions", "etl_updated_at"),
        days,
    )


def update_mart_weather(
    warehouse: Warehouse, daily_weather: DataFrame, days: Days = None
) -> None:
    """Update only the weather columns of existing mart rows that match on city and day."""
    weather = mart.select_mart_weather(daily_weather)
    on_match = take(*schemas.MART_WEATHER)
    warehouse.mart.rewrite(
        lambda target: update(target, weather, mart.CITY_DAY_KEY, on_match), days
    )


def refresh_mart(warehouse: Warehouse, feeds: Feeds, now: datetime) -> RefreshResult:
    """Recompute the days whose sales lines or weather observations changed since the last refresh.

    Rows can arrive long after their timestamps, so a watermark cannot identify new data. Instead,
    each refresh stores per-day row counts and checksums, computed before it processes the rows. The
    first refresh covers every day. The refresh is recorded last, so if it is interrupted, the next
    one picks up its days.
    """
    checksums = _compute_daily_checksums(
        "lines", feeds.lines, "sale_date", "imported_at"
    )
    checksums |= _compute_daily_checksums(
        "weather", feeds.weather_raw, "extraction_date", "ingested_at"
    )
    days = weather_days = None
    if previous_checksums := _read_previous_checksums(warehouse, now):
        days = {day for _, day, *_ in checksums - previous_checksums}
        weather_days = {
            day for feed, day, *_ in checksums - previous_checksums if feed == "weather"
        }

    payloads = tune_shuffle_partitions(feeds.on_days(weather_days).weather_raw)
    upsert_weather_days(warehouse, payloads, feeds.city_aliases, now, weather_days)
    publish_days(warehouse, feeds.on_days(days).lines, feeds, now, days)

    result = RefreshResult(
        MART_NAME,
        warehouse.mart.read(days)
        .filter(F.col("etl_updated_at") == timestamp_literal(now))
        .count(),
    )
    load_id = f"{as_utc(now):%Y%m%dT%H%M%S}"
    for table, records in (
        (warehouse.refresh_tallies, checksums),
        (warehouse.mart_refreshes, [(*result, as_utc(now))]),
    ):
        table.replace_partitions(
            table.rows_of([(*record, load_id) for record in records])
        )
    return result


def _compute_daily_checksums(
    feed: str, df: DataFrame, day: str, arrival_column: str
) -> set[tuple]:
    """Return each day's row count and a checksum of its arrival times, which detects replaced rows."""
    daily_checksums = (
        df.filter(F.col(day).isNotNull())
        .groupBy(day)
        .agg(F.count("*"), F.sum(F.hash(arrival_column) % _CHECKSUM_MODULUS))
    )
    return {(feed, *row) for row in daily_checksums.collect()}


def _read_previous_checksums(warehouse: Warehouse, now: datetime) -> set[tuple]:
    previous_refreshes = warehouse.mart_refreshes.read().filter(
        F.col("refreshed_at") < timestamp_literal(now)
    )
    (load_id,) = previous_refreshes.agg(F.max("load_id")).first()
    checksums = warehouse.refresh_tallies.read().filter(F.col("load_id") == load_id)
    return set(map(tuple, checksums.drop("load_id").collect()))


def _with_audit_timestamps(df: DataFrame, now: datetime) -> DataFrame:
    return df.withColumns(dict.fromkeys(schemas.ROW_HISTORY, timestamp_literal(now)))
