"""Reports on data that is missing, late or filtered out between the source feeds and the mart."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import line_amount, sum_amounts, raw_line_amount
from raincheck.functions.statistics import rounded_ratio
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import union_by_name
from raincheck.plans.mart import filter_active_stores
from raincheck.plans.sales import with_sale_date
from raincheck.plans.weather import resolve_city_aliases


def layer_reconciliation(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate staged line counts and revenue by day and outcome: in the mart, or the exclusion reason."""
    outcome = (
        F.when(F.col("sale_date").isNull(), "no_date")
        .when(F.col("known").isNull(), "unknown_store")
        .when(F.col("is_active"), "in_mart")
        .otherwise("inactive_store")
    )
    return (
        with_sale_date(lines)
        .groupBy("sale_date", "store_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(raw_line_amount()).alias("raw"),
            F.sum(line_amount()).alias("clean"),
        )
        .join(
            stores.select("store_id", "is_active", F.lit(True).alias("known")),
            "store_id",
            "left",
        )
        .groupBy("sale_date", outcome.alias("fate"))
        .agg(
            F.sum("lines").alias("line_count"),
            sum_amounts("raw").alias("raw_amount"),
            sum_amounts("clean").alias("clean_amount"),
        )
    )


def summarize_batches(lines: DataFrame) -> DataFrame:
    """Summarize the staged lines of each import batch."""
    return lines.groupBy("batch_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        sum_amounts(raw_line_amount()).alias("raw_amount"),
    )


def city_name_coverage(
    payloads: DataFrame, aliases: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the city each reported name resolves to, plus store cities with no matching reported name."""
    alias_map = aliases.select(
        F.col("alias_name").alias("reported_name"),
        F.col("city_name").alias("alias_target"),
    )
    reported = (
        payloads.groupBy(F.col("city_name").alias("reported_name"))
        .agg(F.count("*").alias("payload_count"))
        .join(alias_map, "reported_name", "left")
        .withColumn("city_name", F.coalesce("alias_target", "reported_name"))
    )
    store_cities = stores.groupBy("city_name").agg(F.count("*").alias("store_count"))
    unmatched_cities = store_cities.join(
        reported.select("city_name").distinct(), "city_name", "left_anti"
    )
    return (
        union_by_name(
            lookup(reported, store_cities, ["city_name"], "left"), unmatched_cities
        )
        .withColumn("aliased", F.col("alias_target").isNotNull())
        .fillna({"payload_count": 0, "store_count": 0})
        .select("reported_name", "city_name", "aliased", "payload_count", "store_count")
    )


def store_sales_gaps(
    lines: DataFrame, stores: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find the date ranges within a period in which an open, active store has no sales lines.

    Each gap is derived from the sale date that follows it, which avoids a date spine per store. The
    day after the period is added as a sentinel sale date for every store to close its final gap.
    """
    start_dates = filter_active_stores(stores).select(
        "store_id", F.greatest("opening_date", F.lit(first_day)).alias("since")
    )
    sale_dates = (
        with_sale_date(lines)
        .filter(F.col("sale_date").between(first_day, last_day))
        .select("store_id", "sale_date")
        .distinct()
        .join(start_dates, "store_id")
    )
    sentinels = start_dates.withColumn("sale_date", F.lit(last_day + timedelta(days=1)))
    prev_sale_date = F.lag("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    return (
        union_by_name(sale_dates, sentinels)
        .filter(F.col("sale_date") >= F.col("since"))
        .withColumn("first_day", F.coalesce(F.date_add(prev_sale_date, 1), "since"))
        .select(
            "store_id",
            "first_day",
            F.date_sub("sale_date", 1).alias("last_day"),
            F.datediff("sale_date", "first_day").alias("silent_days"),
            (F.col("sale_date") > last_day).alias("ongoing"),
        )
        .filter("silent_days > 0")
    )


def weather_coverage_gaps(
    payloads: DataFrame, aliases: DataFrame, min_hours: int = 6
) -> DataFrame:
    """Find gaps of at least ``min_hours`` clock hours between consecutive polls of a city.

    Polls are deduplicated first, so the window sees one row per city and hour at any polling rate.
    """
    polled_hours = payloads.select(
        "city_name", F.date_trunc("hour", "extraction_timestamp").alias("hour")
    ).distinct()
    return (
        resolve_city_aliases(polled_hours, aliases)
        .distinct()
        .select(
            "city_name",
            F.timestamp_add("hour", F.lit(1), "hour").alias("gap_start"),
            F.lead("hour")
            .over(Window.partitionBy("city_name").orderBy("hour"))
            .alias("gap_end"),
        )
        .withColumn("missing_hours", F.timestamp_diff("hour", "gap_start", "gap_end"))
        .filter(F.col("missing_hours") >= min_hours)
    )


def fill_temperature_gaps(daily_weather: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the daily temperature of each store city, filling gaps by linear interpolation."""
    city_window = Window.partitionBy("city_name").orderBy("date")
    start = F.col("avg_temperature")
    end = F.col("end")
    length = F.col("length")
    offset = F.col("step")
    return (
        daily_weather.filter(start.isNotNull())
        .join(stores.select("city_name").distinct(), "city_name", "left_semi")
        .withColumns(
            {
                "end": F.coalesce(F.lead(start).over(city_window), start),
                "length": F.coalesce(
                    F.datediff(F.lead("date").over(city_window), "date"), F.lit(1)
                ),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), length - 1)))
        .select(
            "city_name",
            F.date_add("date", offset).alias("date"),
            rounded_ratio(start * (length - offset) + end * offset, length, 2)
            .cast(schemas.READING)
            .alias("temperature"),
            (offset > 0).alias("interpolated"),
        )
    )


def late_arrivals(lines: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count each feed's rows by arrival delay in days, with the cumulative share at each delay."""

    def get_delays(
        feed: str, df: DataFrame, arrival_time_col: str, event_time_col: str
    ) -> DataFrame:
        days_late = F.datediff(arrival_time_col, event_time_col).alias("days_late")
        return df.filter(F.col(event_time_col).isNotNull()).select(
            F.lit(feed).alias("feed"), days_late
        )

    feed_window = Window.partitionBy("feed")
    cumulative_share = F.sum("row_count").over(
        feed_window.orderBy("days_late")
    ) / F.sum("row_count").over(feed_window)
    return (
        union_by_name(
            get_delays("sales", lines, "imported_at", "transaction_date"),
            get_delays("weather", payloads, "ingested_at", "extraction_timestamp"),
        )
        .groupBy("feed", "days_late")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cumulative_share", cumulative_share)
    )
