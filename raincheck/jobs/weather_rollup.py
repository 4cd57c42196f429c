"""Daily weather rollups and retention of the underlying staged observations."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import as_utc, previous_day, timestamp_literal, on_days
from raincheck.operators.merge import take, update
from raincheck.plans.forecasts import aggregate_daily_forecast
from raincheck.plans.weather import weather_daily
from raincheck.sources.table import Days, distinct_days
from raincheck.sources.warehouse import Warehouse

# Retention period for staged observations. The lake retains them indefinitely.
RETENTION_DAYS = 30

_CITY_DAY_KEY = ("date", "city_name")
_ROLLUP_COLUMNS = [
    name
    for name in schemas.WEATHER_DAILY
    if name not in (*_CITY_DAY_KEY, "total_precipitation")
]


def upsert_weather_days(
    warehouse: Warehouse,
    payloads: DataFrame,
    aliases: DataFrame,
    now: datetime,
    days: Days = None,
    *,
    keep_purged: bool = True,
) -> None:
    """Aggregate all payloads for ``days`` and upsert the result, preserving existing precipitation values.

    Existing rows for purged days are also preserved, since staging can hold only late-arriving data
    for those days. Disable ``keep_purged`` for payloads that are not subject to retention.
    """
    updates = weather_daily(payloads, aliases).withColumn(
        "etl_created_at", timestamp_literal(now)
    )
    purged_days = (
        distinct_days(warehouse.purged_days.read(), "date") if keep_purged else set()
    )

    def on_match(existing: Column, incoming: Column) -> dict[str, Column]:
        resolved = F.when(on_days("date", purged_days), existing).otherwise(incoming)
        return {name: resolved[name] for name in (*_ROLLUP_COLUMNS, "etl_created_at")}

    warehouse.weather_daily.upsert(updates, on_match, days, grouped=True)


def purge_expired(
    warehouse: Warehouse, as_of: date, retention_days: int = RETENTION_DAYS
) -> set[date]:
    """Delete staged observations from more than ``retention_days`` days before ``as_of`` and return their days.

    The days are marked as purged first. The cutoff falls on a partition boundary, so no files
    of retained days are rewritten.
    """
    if retention_days < 0:
        raise ValueError("keep_days must not be negative")
    staging = warehouse.staged_weather
    purge_log = warehouse.purged_days
    expired_rows = staging.read().filter(
        F.col("extraction_date") < as_of - timedelta(days=retention_days)
    )
    if expired_days := distinct_days(expired_rows, "extraction_date"):
        purge_log.append_new(purge_log.rows_of([(day,) for day in expired_days]))
        staging.empty_days(expired_days)
    return expired_days


def roll_up_yesterday(
    warehouse: Warehouse,
    aliases: DataFrame,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> set[date]:
    """Roll up yesterday's staged observations, purge expired ones and return the purged days. Runs daily."""
    yesterday = [previous_day(now)]
    upsert_weather_days(
        warehouse, warehouse.staged_weather.read(yesterday), aliases, now, yesterday
    )
    return purge_expired(warehouse, as_utc(now).date(), retention_days)


def fill_precipitation(
    warehouse: Warehouse, forecast_slots: DataFrame, days: Days = None
) -> None:
    """Update the precipitation of existing daily rows from the latest forecasts. No rows are inserted."""
    update_columns = ("total_precipitation", "forecast_slots")
    daily_forecast = aggregate_daily_forecast(forecast_slots).select(
        *_CITY_DAY_KEY, *update_columns
    )
    warehouse.weather_daily.rewrite(
        lambda target: update(
            target, daily_forecast, _CITY_DAY_KEY, take(*update_columns)
        ),
        days,
    )
