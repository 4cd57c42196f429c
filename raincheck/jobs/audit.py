"""Audit logging for task events and check results."""

import logging
import secrets
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import as_utc, previous_day, timestamp_literal
from raincheck.operators.constraints import (
    filter_valid,
    filter_rejected,
    with_rejection_reason,
)
from raincheck.plans.health import FAILED, STARTED, SUCCESS, event_rules
from raincheck.sources.literals import create_local_dataframe
from raincheck.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)
_EVENT_SCHEMA = schemas.ETL_LOG | {"rows_affected": "bigint", "run_id": "string"}


def append_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append other flows' valid task events to the audit log and quarantine the invalid ones."""
    validated = with_rejection_reason(events, event_rules())
    warehouse.audit_log.append_new(filter_valid(validated))
    warehouse.rejected_events.append_new(filter_rejected(validated))


class FlowRun:
    """A single run of a flow. Restarting with the same ``day`` and ``now`` resumes the same run."""

    def __init__(
        self, warehouse: Warehouse, flow: str, now: datetime, day: date | None = None
    ):
        self.warehouse = warehouse
        self.flow = flow
        self.now = as_utc(now)
        self.day = day or self.now.date()
        self.run_id = f"{flow}_{self.day:%Y%m%d}_at_{self.now:%Y%m%dT%H%M%S}"

    def log(
        self,
        task: str,
        status: str,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        """Append an event to the audit log, timestamped with the wall-clock time."""
        _log.info(
            "%s %s: %s, rows=%s, error=%s", self.run_id, task, status, row_count, error
        )
        event = (
            secrets.randbits(63),
            self.flow,
            task,
            self.now,
            status,
            row_count,
            error,
            datetime.now(UTC),
            self.run_id,
        )
        self.warehouse.audit_log.append(
            create_local_dataframe(self.warehouse.spark, _EVENT_SCHEMA, [event])
        )

    def conclude(self, task: str, row_count: int, errors: list[str]) -> None:
        """Log a task as failed if there are any errors, and as successful otherwise."""
        self.log(
            task, FAILED if errors else SUCCESS, row_count, ", ".join(errors) or None
        )

    def step(self, task: str, action: Callable[[], int]) -> int:
        """Run ``action``, log its start and outcome, and return its affected row count."""
        self.log(task, STARTED)
        try:
            row_count = action()
        except Exception as error:
            self.log(task, FAILED, error=f"{type(error).__name__}: {error}")
            raise
        self.log(task, SUCCESS, row_count)
        return row_count

    def finished_steps(self) -> set[str]:
        """Return the steps completed in any attempt of this run. Older log partitions are not scanned."""
        recent_events = self.warehouse.audit_log.read_since(
            previous_day(min(self.now, datetime.now(UTC)))
        )
        success_events = recent_events.filter(
            (F.col("run_id") == self.run_id) & (F.col("status") == SUCCESS)
        )
        return {
            task for (task,) in success_events.select("task_id").distinct().collect()
        }

    def record_checks(self, results: DataFrame) -> DataFrame:
        """Store check results with run metadata and return the stored rows. ``day`` defaults to the run's day."""
        run_metadata = {
            "dag_id": F.lit(self.flow),
            "day": F.col("day") if "day" in results.columns else F.lit(self.day),
            "checked_at": timestamp_literal(self.now),
            "load_id": F.lit(self.run_id),
        }
        table = self.warehouse.check_results
        table.replace_partitions(results.withColumns(run_metadata))
        return (
            table.read()
            .filter(F.col("load_id") == self.run_id)
            .select(*results.columns)
        )
