"""Store sales adjusted for weekday, month and weather, using iterative proportional fitting.

Daily sales are modelled as the store's base level times a weekday, a month and a weather factor.
Given the factors, each level has a closed form, so the per-store levels are never collected to the
driver. Each pass collects only one sum per cell (a combination of weekday, month and condition),
and the factors are refitted to that small table.
"""

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.models.features import record_scores
from raincheck.sources.literals import create_local_dataframe
from raincheck.sources.scratch import cached, materialize
from raincheck.sources.warehouse import Warehouse

FACTOR_KINDS = ["weekday", "month", "condition"]
# Tighten the stopping tolerance by this factor so that the store levels converge too.
_MARGIN = 100
_MIN_IMPROVEMENT_RATIO = 0.999
_PASS_HISTORY_SIZE = 15


class ConvergenceError(RuntimeError):
    """Raised when a fit does not reach its tolerance. Its metrics are stored, but its factors are not."""


def fit_adjusted_store_sales(
    warehouse: Warehouse,
    mart: DataFrame,
    tolerance: float = 1e-6,
    max_passes: int = 500,
) -> DataFrame:
    """Fit the model on days with positive sales, and return each store's mean and adjusted sales.

    Modelled and actual totals must match within the relative ``tolerance`` for every store and factor.
    Records convergence metrics, and raises ``ConvergenceError`` if not converged after ``max_passes``.
    """
    store_days = materialize(
        mart.filter(F.col("total_sales") > 0).select(
            "store_id",
            F.col("total_sales").cast("double").alias("sales"),
            F.date_format("report_date", "EEEE").alias("weekday"),
            F.date_format("report_date", "yyyy-MM").alias("month"),
            F.col("weather_condition").alias("condition"),
        )
    )
    with cached(store_days.repartition("store_id")) as partitioned_df:
        factors, passes, error = _Factors(partitioned_df), 0, 0.0
        while factors.cells:
            exposure = _sum_levels_by_cell(factors.attach_to(partitioned_df))
            passes, error = passes + 1, factors.worst_error(exposure)
            if error <= tolerance / _MARGIN or passes >= max_passes:
                break
            factors.improve(exposure, tolerance / _MARGIN**2)

    record_scores(
        warehouse,
        "adjusted_sales",
        {"converged": error <= tolerance, "passes": passes, "error": error},
    )
    if not error <= tolerance:
        raise ConvergenceError(
            f"the sales factors are off by a relative {error:g} after {passes} passes"
        )
    warehouse.sales_factors.replace_all(
        warehouse.sales_factors.rows_of(factors.listed())
    )
    return (
        factors.attach_to(store_days)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("days_count"),
            F.avg("sales").alias("mean_sales"),
            (F.sum("sales") / F.sum("factor")).alias("adjusted_sales"),
        )
    )


def _sum_levels_by_cell(store_days: DataFrame) -> np.ndarray:
    """Run one pass: fit each store's level to its total sales, then sum the levels per cell."""
    store_window = Window.partitionBy("store_id")
    levels_df = store_days.withColumn(
        "level", F.sum("sales").over(store_window) / F.sum("factor").over(store_window)
    )
    return np.array(
        [total for _, total in sorted(levels_df.groupBy("cell").sum("level").collect())]
    )


class _Factors:
    """Multiplicative factors and the cells (combinations of weekday, month and condition) they apply to."""

    def __init__(self, store_days: DataFrame):
        totals_df = store_days.groupBy(*FACTOR_KINDS).agg(
            F.sum("sales").alias("sales"), F.count("*").alias("days")
        )
        rows = sorted(totals_df.collect(), key=repr)
        self.cells = [tuple(row[kind] for kind in FACTOR_KINDS) for row in rows]
        self._names = list(
            dict.fromkeys((kind, row[kind]) for kind in FACTOR_KINDS for row in rows)
        )
        index_by_name = {name: index for index, name in enumerate(self._names)}
        # Factor indices, with one row per factor kind and one column per cell.
        self._members = np.array(
            [[index_by_name[kind, row[kind]] for row in rows] for kind in FACTOR_KINDS],
            dtype=int,
        )
        self._days = np.array([row.days for row in rows])
        self._actual = self._per_factor(np.array([row.sales for row in rows]))
        self._logs = np.zeros(len(self._names))
        self._history = deque(maxlen=_PASS_HISTORY_SIZE)

    def attach_to(self, store_days: DataFrame) -> DataFrame:
        """Add each day's ``cell`` index and ``factor``, the product of its three factors."""
        schema = dict.fromkeys(FACTOR_KINDS, "string") | {
            "cell": "int",
            "factor": "double",
        }
        rows = [
            (*cell, index, factor)
            for index, (cell, factor) in enumerate(zip(self.cells, self._products()))
        ]
        cells_df = create_local_dataframe(store_days.sparkSession, schema, rows)
        return store_days.join(
            cells_df,
            [store_days[kind].eqNullSafe(cells_df[kind]) for kind in FACTOR_KINDS],
        )

    def listed(self) -> list[tuple[str, str | None, float]]:
        """Return the factors as ``(kind, value, factor)`` tuples."""
        return [
            (*name, factor) for name, factor in zip(self._names, np.exp(self._logs))
        ]

    def worst_error(self, exposure: np.ndarray) -> float:
        """Return the maximum relative error between actual and modelled sales across all factors."""
        return np.abs(self._shortfall(exposure) - 1).max()

    def improve(self, exposure: np.ndarray, tolerance: float) -> None:
        """Refit the factors with levels fixed, apply Anderson acceleration, and normalise to mean 1 over all days."""
        initial_logs = self._logs.copy()
        previous_error = np.inf
        error = np.finfo(float).max
        # Stop once the error plateaus: the next pass gains more from updated levels and acceleration.
        while tolerance < error < _MIN_IMPROVEMENT_RATIO * previous_error:
            for factor_indices in map(np.unique, self._members):
                self._logs[factor_indices] += np.log(
                    self._shortfall(exposure)[factor_indices]
                )
            previous_error = error
            error = self.worst_error(exposure)
        self._history.append((self._logs.copy(), self._logs - initial_logs))
        self._logs += self._leap()
        self._logs[np.unique(self._members[0])] -= np.log(
            np.average(self._products(), weights=self._days)
        )

    def _leap(self) -> np.ndarray:
        """Return the Anderson acceleration step, combining recent iterates to minimise the residual.

        Without it, convergence takes hundreds of passes when stores have few days in common.
        """
        iterates, residuals = (np.array(series) for series in zip(*self._history))
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=None
        )[0]
        step = -np.diff(iterates, axis=0).T @ coefficients
        return step / max(1, np.abs(step).max())

    def _products(self) -> np.ndarray:
        return np.exp(self._logs[self._members].sum(axis=0))

    def _per_factor(self, cell_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._members.ravel(), np.tile(cell_values, len(FACTOR_KINDS))
        )

    def _shortfall(self, exposure: np.ndarray) -> np.ndarray:
        return self._actual / self._per_factor(exposure * self._products())
