"""End-to-end daily pipeline, from the raw feeds to the exported report, in a single application."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import sum_amounts
from raincheck.jobs.audit import FlowRun
from raincheck.jobs.mart_refresh import publish_days, delete_stale_mart_rows
from raincheck.jobs.reports import export_daily_report
from raincheck.jobs.sales_load import load_sales
from raincheck.jobs.sales_staging import quarantine_lines
from raincheck.jobs.weather_rollup import upsert_weather_days
from raincheck.operators.checks import ChecksFailed, get_failed_check_names
from raincheck.operators.constraints import (
    filter_valid,
    filter_rejected,
    with_rejection_reason,
)
from raincheck.operators.projection import union_by_name
from raincheck.plans.quality import run_load_checks
from raincheck.plans.sales import completeness_rules
from raincheck.plans.weather import parse_payloads
from raincheck.sources.csv_files import read_reports
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import cached
from raincheck.sources.warehouse import Warehouse

STEPS = (
    "extract",
    "quarantine",
    "ods_sales",
    "weather_daily",
    "checks",
    "mart",
    "report",
)


class DailyRun:
    """A pipeline run for a given day and run timestamp.

    Each step is idempotent and reads the stored output of earlier steps. A restart with the same ``day``
    and ``now`` skips the steps that the audit log shows as completed; a later ``now`` reloads the day.
    """

    def __init__(self, warehouse: Warehouse, feeds: Feeds, day: date, now: datetime):
        self.warehouse = warehouse
        self.feeds = feeds.on_days([day])
        self.day = day
        self.now = now
        self.run = FlowRun(warehouse, "daily_run", now, day)
        self._load_id = f"day_{day:%Y%m%d}"
        self._tables = {
            "extract": warehouse.extracted_sales,
            "ods_sales": warehouse.sales,
            "weather_daily": warehouse.weather_daily,
            "mart": warehouse.mart,
        }

    def execute(self, stop_after: str = STEPS[-1]) -> None:
        """Run the pending steps through ``stop_after``. If a check fails, nothing is published to the mart."""
        requested_steps = STEPS[: STEPS.index(stop_after) + 1]
        completed_steps = self.run.finished_steps()
        for table in (*self._tables.values(), self.warehouse.audit_log):
            table.create()
        actions = (
            self._extract,
            self._quarantine,
            self._clean,
            self._roll_up,
            self._check,
            self._publish,
            self._report,
        )
        for step, action in zip(requested_steps, actions):
            if step not in completed_steps:
                self.run.step(step, action)

    def summary(self) -> DataFrame:
        """Return the row count and total amount of each step's stored output."""
        amount_columns = {
            "ods_sales": "total_amount",
            "mart": "total_sales",
            "report": "total_sales",
        }

        def summarize_step(step: str) -> DataFrame:
            amount = (
                sum_amounts(amount_columns[step])
                if step in amount_columns
                else F.lit(None).cast(schemas.MONEY)
            )
            return self._stored(step).agg(
                F.lit(step).alias("step"),
                F.count("*").alias("row_count"),
                amount.alias("total_amount"),
            )

        return union_by_name(
            *(summarize_step(step) for step in STEPS if step != "checks")
        )

    def _stored(self, step: str) -> DataFrame:
        warehouse = self.warehouse
        if step == "quarantine":
            return warehouse.rejected_sales.read().filter(
                F.col("load_id") == self._load_id
            )
        if step == "report":
            return read_reports(warehouse.spark, warehouse.exports, self.day)
        return self._tables[step].read([self.day])

    def _extract(self) -> int:
        """Snapshot the day's sales lines so later steps see consistent input even if more arrive mid-run."""
        self.warehouse.extracted_sales.replace_partition(self.day, self.feeds.lines)
        return self._stored("extract").count()

    def _checked_lines(self) -> DataFrame:
        return with_rejection_reason(self._stored("extract"), completeness_rules())

    def _quarantine(self) -> int:
        quarantine_lines(self.warehouse, self._checked_lines(), self._load_id)
        return self._stored("quarantine").count()

    def _clean(self) -> int:
        valid_lines = filter_valid(self._checked_lines())
        if valid_lines.isEmpty():
            self.warehouse.sales.empty_days([self.day])
        else:
            load_sales(self.warehouse, valid_lines, self.run.run_id, self.now)
        return self._stored("ods_sales").count()

    def _roll_up(self) -> int:
        with cached(parse_payloads(self.feeds.weather_raw)) as parsed:
            self.warehouse.rejected_weather.append_new(filter_rejected(parsed))
            upsert_weather_days(
                self.warehouse,
                filter_valid(parsed),
                self.feeds.city_aliases,
                self.now,
                [self.day],
            )
        return self._stored("weather_daily").count()

    def _check(self) -> int:
        if failed_checks := get_failed_check_names(
            self.run.record_checks(run_load_checks(self._stored("ods_sales"), self.now))
        ):
            raise ChecksFailed(failed_checks)
        return 0

    def _publish(self) -> int:
        cleaned_lines = self._stored("ods_sales")
        delete_stale_mart_rows(self.warehouse, cleaned_lines, [self.day])
        publish_days(self.warehouse, cleaned_lines, self.feeds, self.now, [self.day])
        return self._stored("mart").count()

    def _report(self) -> int:
        return export_daily_report(
            self.warehouse, self.day, self.warehouse.exports
        ).row_count
