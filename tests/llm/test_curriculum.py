import numpy as np
import pytest
from pyspark.sql import functions as F

from raincheck.llm.curriculum import (
    assign_schedules_round_robin,
    schedule_documents,
    build_training_order,
)
from raincheck.sources.literals import create_local_dataframe
from tests.support import collect_rows, collect_sorted_rows, settings

SIZES_SCHEMA = {"doc_id": "long", "source": "string", "size": "long"}
SCHEDULES_SCHEMA = {"source": "string", "schedule": "array<double>"}


def run_schedule_documents(spark, sizes_by_source, schedules, **options):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs_df = create_local_dataframe(
        spark, SIZES_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    return schedule_documents(
        docs_df, create_local_dataframe(spark, SCHEDULES_SCHEMA, schedules), **options
    )


def test_assigns_schedules_round_robin_in_code_point_order(spark):
    docs_df = create_local_dataframe(
        spark,
        {"source": "string"},
        [(source,) for source in ["a", None, "😀", "Z", "￿", "a"]],
    )
    schedule_by_source = dict(
        collect_rows(assign_schedules_round_robin(docs_df, [[1], [2], [3]]))
    )
    assert schedule_by_source == {"Z": [1], "a": [2], "￿": [3], "😀": [1], None: [2]}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes_by_source = {"large": [10] * 88, "medium": [10] * 11, None: [5, 5]}
    scheduled_df = run_schedule_documents(
        spark, sizes_by_source, [("large", [1]), ("medium", [0, 2]), (None, [6, 6, 6])]
    )
    totals_df = scheduled_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    # The null source hits its cap first. Redistributing its excess budget then caps "medium" too.
    assert collect_sorted_rows(totals_df) == [
        (None, 10, 30, 30),
        ("large", 880, 640, 640),
        ("medium", 110, 330, 330),
    ]


def test_positions_match_inverse_cdf_of_schedule(spark):
    schedule = [0, 4, 4, 0, 0, 1]
    training_order_df = build_training_order(
        run_schedule_documents(
            spark, {"only": [3] * 100}, [("only", schedule)], budget_share=2
        )
    )
    grid = np.linspace(0, 1, 200_001)
    cumulative_weights = np.cumsum(
        np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
    )
    expected = grid[
        np.searchsorted(
            cumulative_weights, (np.arange(200) + 0.5) / 200 * cumulative_weights[-1]
        )
    ]
    epochs, positions = zip(*collect_rows(training_order_df, "epoch", "position"))
    assert list(positions) == pytest.approx(expected, abs=1e-4)
    assert epochs == (0,) * 100 + (1,) * 100


def test_source_mixture_follows_schedules(spark):
    scheduled_df = run_schedule_documents(
        spark,
        {"early": [1] * 400, "late": [2] * 200},
        [("early", [1, 0]), ("late", [0, 1])],
    )
    word_sources = [
        source
        for source, size in collect_rows(
            build_training_order(scheduled_df), "source", "size"
        )
        for _ in range(size)
    ]
    late_shares = [
        word_sources[start : start + 200].count("late") / 200
        for start in range(0, 800, 200)
    ]
    assert late_shares == pytest.approx([1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.02)


def test_whole_document_sampling_approximates_target_regardless_of_partitioning(spark):
    sizes_by_source = {"a": list(range(1, 90)), "b": list(range(5, 60))}
    results = []
    for n_partitions in (1, 13):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            scheduled_df = run_schedule_documents(
                spark, sizes_by_source, [("a", [1, 2]), ("b", [3])]
            )
            results.append(
                collect_sorted_rows(
                    scheduled_df,
                    "doc_id",
                    "source",
                    "size",
                    "target",
                    "taken",
                    "positions",
                )
            )
    assert results[0] == results[1]
    for source, sizes in sizes_by_source.items():
        source_rows = [row for row in results[0] if row[1] == source]
        assert (
            abs(sum(row[4] for row in source_rows) - source_rows[0][3])
            <= max(sizes) / 2
        )
        assert all(
            taken == size * len(positions) <= 3 * size
            for _, _, size, _, taken, positions in source_rows
        )


def test_rows_with_null_id_are_not_ordered_by_size(spark):
    docs_df = create_local_dataframe(
        spark, SIZES_SCHEMA, [(None, "a", size) for size in range(1, 201)]
    )
    training_order_df = build_training_order(
        schedule_documents(
            docs_df, create_local_dataframe(spark, SCHEDULES_SCHEMA, [("a", [1])])
        )
    )
    sizes = [size for (size,) in collect_rows(training_order_df, "size")]
    assert sorted(sizes) == list(range(1, 201))
    assert abs(np.corrcoef(sizes, range(200))[0, 1]) < 0.25


def test_skips_null_or_non_positive_sizes_and_unscheduled_sources(spark):
    sizes_by_source = {
        "a": [None, 0, -4, 10],
        "empty": [0],
        "unlisted": [5],
        "blank": [5],
    }
    scheduled_df = run_schedule_documents(
        spark,
        sizes_by_source,
        [("a", [1]), ("a", [1]), ("empty", [1]), ("blank", []), ("absent", [9])],
    )
    assert [
        taken for _, taken in collect_sorted_rows(scheduled_df, "doc_id", "taken")
    ] == [0, 0, 0, 20, 0, 0, 0]


def test_oversized_budget_is_capped_by_max_epochs(spark):
    scheduled_df = run_schedule_documents(
        spark,
        {"a": [1], "b": [100]},
        [("a", [5]), ("b", [1])],
        budget_share=10,
        max_epochs=2,
    )
    assert collect_sorted_rows(scheduled_df, "source", "taken") == [
        ("a", 2),
        ("b", 200),
    ]


@pytest.mark.parametrize(
    "schedules", [[("a", [1, -1])], [("a", [1, None])], [("a", [1]), ("a", [2])]]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="single schedule"):
        run_schedule_documents(spark, {"a": [1]}, schedules)
