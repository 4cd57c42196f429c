"""Publish the correlation and ranking reports for BI tools, using only the stored mart."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions import labels
from raincheck.functions.amounts import sum_amounts
from raincheck.functions.dates import month_start
from raincheck.operators.projection import union_by_name
from raincheck.plans.store_performance import RANKING_MONTHS, store_ranking
from raincheck.plans.weather_effects import CORRELATION_DAYS, sales_weather_correlation
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.table import TableLayout, Table
from raincheck.sources.warehouse import Warehouse

CORRELATION_LAYOUT = TableLayout(
    "sales_weather_correlation",
    schemas.CORRELATION_REPORT | {"as_of": "date"},
    ("as_of",),
)
RANKING_LAYOUT = TableLayout(
    "store_performance_ranking", schemas.RANKING_REPORT | {"as_of": "date"}, ("as_of",)
)


def publish_analytics(warehouse: Warehouse, as_of: date, output: str) -> None:
    """Write both reports in display order, overwriting only the partition for ``as_of``."""
    correlation_input_df = tune_shuffle_partitions(
        warehouse.mart.read_since(as_of - timedelta(days=CORRELATION_DAYS))
    )
    ranking_input_df = tune_shuffle_partitions(
        warehouse.mart.read_since(month_start(as_of, RANKING_MONTHS))
    )
    Table(warehouse.spark, output, CORRELATION_LAYOUT).replace_partition(
        as_of, sales_weather_correlation(correlation_input_df, as_of)
    )
    Table(warehouse.spark, output, RANKING_LAYOUT).replace_partition(
        as_of, store_ranking(ranking_input_df, as_of)
    )


def compute_control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Compute the published row count, sales total and flagged row count per ``as_of``, report and city."""
    report_specs = (
        (
            CORRELATION_LAYOUT,
            "avg_daily_sales_rub",
            F.col("recommendation") != labels.NO_CLEAR_CORRELATION,
        ),
        (RANKING_LAYOUT, "monthly_sales_rub", F.col("trend") == labels.FALLING),
    )
    totals = (
        Table(spark, output, layout)
        .read()
        .groupBy("as_of", F.lit(layout.folder).alias("report"), "city_name")
        .agg(
            F.count("*").alias("row_count"),
            sum_amounts(sales_col).alias("control_total"),
            F.count_if(is_flagged).alias("flagged_rows"),
        )
        for layout, sales_col, is_flagged in report_specs
    )
    return union_by_name(*totals)
