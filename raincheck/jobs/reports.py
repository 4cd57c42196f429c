"""Daily report exports."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.amounts import sum_amounts
from raincheck.operators.projection import union_by_name
from raincheck.plans.mart import daily_report
from raincheck.sources.csv_files import (
    truncate_report,
    read_reports,
    report_url,
    write_reports,
)
from raincheck.sources.literals import date_range
from raincheck.sources.warehouse import Warehouse

EXPORTED, NO_DATA = "success", "no_data"


class ReportStatus(NamedTuple):
    """The outcome of one day's export."""

    status: str
    file_url: str | None
    row_count: int
    date: date


def export_daily_report(
    warehouse: Warehouse, day: date, output_path: str
) -> ReportStatus:
    """Write or overwrite one day's report from the stored mart. Runs every morning.

    No report is created for a day without rows. If one already exists, it is truncated to its header.
    """
    report = daily_report(warehouse.mart.read([day]), day)
    row_count = report.count()
    if not row_count:
        truncate_report(warehouse.spark, output_path, day)
        return ReportStatus(NO_DATA, None, 0, day)
    write_reports(report, output_path)
    return ReportStatus(EXPORTED, report_url(output_path, day), row_count, day)


def export_all_reports(
    mart: DataFrame, output_path: str, first_day: date, last_day: date
) -> DataFrame:
    """Export every day of a mart in one pass, then read the files back and return a status per day.

    The result also includes the days from ``first_day`` to ``last_day`` that have no report.
    """
    spark = mart.sparkSession
    write_reports(mart, output_path)
    row_count = F.count("report_folder")
    return (
        union_by_name(
            read_reports(spark, output_path),
            date_range(spark, first_day, last_day, "report_date"),
        )
        .groupBy("report_date")
        .agg(
            F.when(row_count > 0, EXPORTED).otherwise(NO_DATA).alias("status"),
            F.max("report_folder").alias("report_folder"),
            row_count.alias("row_count"),
            sum_amounts("total_sales").alias("total_sales"),
        )
    )
