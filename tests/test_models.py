"""Tests for model invariants and accuracy on holdout dates."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.models import (
    adjusted_sales,
    product_demand,
    sales_forecast,
    segments,
    stock_plan,
)
from raincheck.plans.orders import order_quantities
from raincheck.queries import models
from raincheck.queries.definitions import build_sql_definition
from raincheck.queries.mart import daily_sales_weather
from raincheck.queries.weather import logged_forecast_slots, weather_daily
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse
from tests.awkward_rows import NINE_AM_EPOCH, forecast_json
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    parse_timestamp,
    make_api_call,
    connect_duckdb,
    make_weather_json,
    create_feeds,
    create_df,
    make_receipt_line,
    make_weather_payload,
    make_product,
    make_api_response,
    collect_sorted_rows,
    settings,
    make_store,
    values,
    write_inputs,
)

APRIL = date(2026, 4, 1)
QUERIES = [
    models.weather_adjusted_store_sales,
    models.sales_forecast_with_weather,
    models.category_mix_forecast,
    models.store_segments,
    models.weather_driven_stock_plan,
]


@pytest.fixture(scope="module")
def mart(spark, sample):
    return materialize(daily_sales_weather(spark, sample))


def read_model_scores(warehouse):
    return dict(collect_sorted_rows(warehouse.model_scores.read(), "metric", "value"))


def triple_april_values(df, column):
    return df.withColumn(
        column, F.when(F.col("report_date") >= APRIL, 3).otherwise(1) * F.col(column)
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, models.product_demand_forecast, models.store_order_quantities]
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert collect_sorted_rows(query(spark, empty_data)) == []


@pytest.mark.parametrize("query", QUERIES)
def test_edge_case_input_returns_finite_values(spark, mixed_data, query):
    result = query(spark, mixed_data).toPandas()
    assert len(result) and not result.isna().any().any()
    assert np.isfinite(result.select_dtypes("number")).all().all()


def assert_fitted_totals_match_sales(warehouse, mart):
    levels = (
        adjusted_sales.fit_adjusted_store_sales(warehouse, mart)
        .toPandas()
        .set_index("store_id")
    )
    factors = {
        (kind, value): factor
        for kind, value, factor in collect_sorted_rows(warehouse.sales_factors.read())
    }
    daily_pdf = mart.where("total_sales > 0").toPandas()
    daily_pdf["sales"] = daily_pdf.total_sales.astype(float)
    daily_pdf["weekday"] = [f"{day:%A}" for day in daily_pdf.report_date]
    daily_pdf["month"] = [day.isoformat()[:7] for day in daily_pdf.report_date]
    daily_pdf["condition"] = daily_pdf.weather_condition
    product_of_factors = np.prod(
        [
            [factors[kind, value] for value in daily_pdf[kind]]
            for kind in adjusted_sales.FACTOR_KINDS
        ],
        axis=0,
    )
    daily_pdf["model"] = (
        daily_pdf.store_id.map(levels.adjusted_sales) * product_of_factors
    )

    assert read_model_scores(warehouse)["converged"] == 1
    assert product_of_factors.mean() == pytest.approx(1)
    assert levels.mean_sales.to_dict() == pytest.approx(
        daily_pdf.groupby("store_id").sales.mean().to_dict()
    )
    for kind in ("store_id", *adjusted_sales.FACTOR_KINDS):
        totals = daily_pdf.groupby(kind, dropna=False)[["model", "sales"]].sum()
        assert totals.model.to_list() == pytest.approx(totals.sales.to_list(), rel=1e-6)


def test_adjusted_sales_match_marginal_totals(warehouse, mart):
    assert_fitted_totals_match_sales(warehouse, mart)


def test_adjusted_sales_match_marginal_totals_with_outliers(
    spark, warehouse, mixed_data
):
    assert_fitted_totals_match_sales(
        warehouse, materialize(daily_sales_weather(spark, mixed_data))
    )


def test_adjusted_sales_match_marginal_totals_with_minimal_date_overlap(
    spark, warehouse
):
    rng = random.Random(0)
    rows = [
        {
            "store_id": n,
            "report_date": date(2025, 1, 1) + timedelta(days=30 * n + day),
            "total_sales": rng.randint(1, 10 ** (n % 4 + 2)),
        }
        for n in range(10)
        for day in range(33)
    ]
    assert_fitted_totals_match_sales(warehouse, create_df(spark, schemas.MART, rows))


def test_fit_raises_and_records_non_convergence(warehouse, mart):
    with pytest.raises(adjusted_sales.ConvergenceError):
        adjusted_sales.fit_adjusted_store_sales(warehouse, mart, max_passes=1)
    assert (
        read_model_scores(warehouse)["converged"] == 0
        and not warehouse.sales_factors.has_files()
    )


def test_sales_forecast_beats_mean_baseline_without_data_leakage(
    spark, warehouse, mart
):
    scored_pdf = sales_forecast.backtest(warehouse, mart, APRIL, DAY).toPandas()
    daily_pdf = mart.toPandas().astype({"total_sales": float})
    means = (
        daily_pdf[daily_pdf.report_date < APRIL].groupby("store_id").total_sales.mean()
    )
    assert (
        len(scored_pdf)
        == (
            daily_pdf.report_date.between(APRIL, DAY)
            & daily_pdf.store_id.isin(means.index)
        ).sum()
    )
    assert scored_pdf.baseline_sales.to_list() == pytest.approx(
        scored_pdf.store_id.map(means).to_list()
    )

    errors = [
        (scored_pdf[name] - scored_pdf.actual_sales.astype(float)).abs().mean()
        for name in ("predicted_sales", "baseline_sales")
    ]
    assert errors[0] <= 0.8 * errors[1]
    assert read_model_scores(warehouse) == pytest.approx(
        {"model_error": errors[0], "baseline_error": errors[1]}
    )

    columns = ["store_id", "report_date", "predicted_sales"]
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun_df = sales_forecast.backtest(
            warehouse,
            triple_april_values(mart, "total_sales").repartition(5),
            APRIL,
            DAY,
        )
        assert collect_sorted_rows(rerun_df, *columns) == sorted(
            scored_pdf[columns].itertuples(index=False, name=None)
        )


def test_stores_are_assigned_to_nearest_centroid(spark, warehouse, sample):
    feeds = Feeds.from_folder(spark, sample)
    profiles_df = segments.build_store_profiles(
        feeds.lines, feeds.stores, feeds.products
    )
    segments_pdf = (
        segments.segment_stores(warehouse, profiles_df)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )

    sales_lines = connect_duckdb(sample).sql("""
        SELECT store_id, category FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
        WHERE stores.is_active
    """)
    counts = sales_lines.df().value_counts().unstack(fill_value=0).sort_index()
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.to_list() == [0, 1, 2, 3]
    assert segments_pdf.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert segments_pdf.segment.to_list() == distances.argmin(axis=1).tolist()
    assert np.allclose(segments_pdf.distance, distances.min(axis=1))

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun_df = segments.segment_stores(warehouse, profiles_df.repartition(5))
        assert collect_sorted_rows(rerun_df, "store_id", "segment") == list(
            segments_pdf.segment.items()
        )


def test_segmentation_handles_few_distinct_profiles_and_new_store(spark, warehouse):
    def build_profiles(*lines):
        products = [
            make_product(1, "Bread"),
            make_product(2, "Fish"),
            make_product(3, "Toys"),
        ]
        feeds = create_feeds(
            spark,
            receipt_lines=lines,
            stores=[make_store(n) for n in range(9)],
            products=products,
        )
        return segments.build_store_profiles(feeds.lines, feeds.stores, feeds.products)

    actual = collect_sorted_rows(
        segments.segment_stores(
            warehouse,
            build_profiles(
                make_receipt_line(),
                make_receipt_line(store_id=2),
                make_receipt_line(store_id=3, product_id=2),
            ),
        )
    )
    assert actual == [(1, 1, 1, 0.0), (2, 1, 1, 0.0), (3, 1, 0, 0.0)]
    new_store_df = build_profiles(
        make_receipt_line(store_id=8, product_id=2),
        make_receipt_line(store_id=8, product_id=3),
    )
    assert collect_sorted_rows(segments.assign(warehouse, new_store_df)) == [
        (8, 2, 0, pytest.approx(0.5**0.5))
    ]


def test_four_imbalanced_profiles_produce_four_segments(spark, warehouse):
    lines = [
        make_receipt_line(store_id=n, product_id=max(n - 195, 1)) for n in range(200)
    ]
    products = [make_product(n, f"Category {n}") for n in range(1, 5)]
    feeds = create_feeds(
        spark,
        receipt_lines=lines,
        stores=[make_store(n) for n in range(200)],
        products=products,
    )
    segments_df = segments.segment_stores(
        warehouse,
        segments.build_store_profiles(feeds.lines, feeds.stores, feeds.products),
    )
    assert values(segments_df.groupBy("segment").count(), "count") == [1, 1, 1, 197]


def test_stock_plan_recovers_synthetic_weather_effect(spark, tmp_path):
    """It rains every third day: daily umbrella sales rise from 2 to 8, ices fall from 8 to 2 and bread stays at 5."""
    cities, lines, payloads = {1: "Wetton", 2: "Sunbury", 3: "Unforecast"}, [], []
    for days_ago in range(1, 64):
        day = DAY - timedelta(days=days_ago)
        rainy = days_ago % 3 == 0
        for store_id, city in cities.items():
            payloads.append(
                make_weather_payload(
                    len(payloads),
                    f"{day} 09:00",
                    make_weather_json(sky="Rain" if rainy else "Clear"),
                    city_name=city,
                )
            )
            for product_id, count in zip((1, 2, 3), (8, 2, 5) if rainy else (2, 8, 5)):
                lines += [
                    make_receipt_line(
                        store_id=store_id,
                        product_id=product_id,
                        transaction_date=f"{day} 10:00",
                    )
                ] * count

    def make_forecast_call(request_id, city, condition):
        slots = [
            {
                "dt": NINE_AM_EPOCH + 86400 * days_ahead,
                "main": {"temp": 5},
                "weather": [{"main": condition}],
            }
            for days_ahead in range(1, 6)
        ]
        return make_api_call(
            request_id,
            [make_api_response(forecast_json(*slots))],
            "forecast",
            city_requested=city,
        )

    data_dir = write_inputs(
        tmp_path,
        receipt_lines=lines,
        weather_raw=payloads,
        stores=[
            make_store(store_id, city_name=city) for store_id, city in cities.items()
        ],
        products=[
            make_product(1, "Umbrellas"),
            make_product(2, "Ices"),
            make_product(3, "Bread"),
        ],
        weather_calls=[
            make_forecast_call(1, "Wetton", "Rain"),
            make_forecast_call(2, "Sunbury", "Clear"),
        ],
    )
    plan = (
        models.weather_driven_stock_plan(spark, data_dir)
        .toPandas()
        .sort_values(["store_id", "product_id"])
    )
    assert plan.usual_units.to_list() == pytest.approx([20, 30, 25] * 3, rel=0.01)
    assert plan.expected_units.to_list() == pytest.approx(
        [40, 10, 25, 10, 40, 25, 20, 30, 25], rel=0.03
    )
    assert plan.advice.to_list() == [
        "order_more",
        "order_less",
        "keep",
        "order_less",
        "order_more",
        "keep",
        *["no_forecast"] * 3,
    ]
    assert plan.change_units.to_list() == pytest.approx(
        [20, -20, 0, -10, 10, 0, 0, 0, 0], abs=1
    )

    feeds = Feeds.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stock_plan.fit_demand_models(
        warehouse, feeds, weather_daily(spark, data_dir), NOW.date()
    )
    extra_lines = [
        lines[0] | {"product_id": n, "quantity": units}
        for n, units in ((4, 1), (5, 5000))
    ]
    products = [
        make_product(1, "Umbrellas", is_active=False),
        make_product(4, "Umbrellas"),
        make_product(5, "Umbrellas"),
    ]
    updated_feeds = create_feeds(
        spark,
        receipt_lines=lines + extra_lines,
        stores=[make_store(1, city_name="Wetton")],
        products=products,
    )
    plan = stock_plan.build_stock_plan(
        warehouse, updated_feeds, logged_forecast_slots(spark, data_dir), NOW
    )
    assert collect_sorted_rows(plan, "product_id", "advice", "change_units") == [
        (1, "inactive_product", 0),
        (4, "keep", 0),
        (5, "order_more", pytest.approx(5000 / 63 * 5, rel=0.05)),
    ]


def test_stock_plan_beats_baseline_on_holdout_sales(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    plan = models.weather_driven_stock_plan(
        spark, data_dir, now=parse_timestamp("2026-04-16 00:00")
    ).where("forecast_days >= 3")
    planned_pdf = (
        plan.groupBy("city_name", "category")
        .sum("expected_units", "usual_units")
        .toPandas()
    )
    actual_sales = connect_duckdb(data_dir).sql("""
        SELECT city_name, category, sum(greatest(quantity, 0)) AS units
        FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
        WHERE stores.is_active AND CAST(transaction_date AS DATE) BETWEEN DATE '2026-04-16' AND DATE '2026-04-20'
        GROUP BY ALL
    """)
    joined_pdf = planned_pdf.merge(actual_sales.df(), how="left").fillna(0)
    errors = [
        (joined_pdf[f"sum({name})"] - joined_pdf.units).abs().sum()
        for name in ("expected_units", "usual_units")
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_product_demand_beats_baseline(spark, sample):
    forecast_df = models.product_demand_forecast(spark, sample)
    expected = (
        connect_duckdb(sample)
        .sql(build_sql_definition("product_demand_actuals"))
        .fetchall()
    )
    assert_same_rows(collect_sorted_rows(forecast_df.drop("predicted_units")), expected)
    scored_df = forecast_df.where("actual_units IS NOT NULL").join(
        Feeds.from_folder(spark, sample).products, "product_id"
    )
    units_pdf = (
        scored_df.toPandas()
        .set_index(["plan_date", "store_id", "category"])
        .filter(like="_units")
    )
    for pdf in (units_pdf, units_pdf.groupby(units_pdf.index.names).sum()):
        errors = np.log1p(pdf).sub(np.log1p(pdf.actual_units), axis=0).pow(2).sum()
        assert errors.predicted_units <= 0.8 * errors.baseline_units
    assert units_pdf.predicted_units.sum() == pytest.approx(
        units_pdf.actual_units.sum(), rel=0.3
    )


def test_product_demand_does_not_leak_future_data(spark, tmp_path):
    def predict_units(name, lines, payloads, calls):
        tables = {
            "receipt_lines": lines,
            "weather_raw": payloads,
            "forecast_calls": calls,
        }
        data_dir = write_inputs(
            tmp_path / name,
            stores=[make_store(1)],
            products=[make_product(1)],
            **tables,
        )
        return collect_sorted_rows(
            models.product_demand_forecast(spark, data_dir, backtest_weeks=0),
            "predicted_units",
        )

    def make_forecast_call(request_id, condition, requested_at):
        slots = [
            {
                "dt": NINE_AM_EPOCH + 86400 * days_ahead,
                "main": {"temp": 5},
                "weather": [{"main": condition}],
            }
            for days_ahead in range(1, 6)
        ]
        return make_api_call(
            request_id,
            [make_api_response(forecast_json(*slots), when=requested_at)],
            "forecast",
            requested_at=requested_at,
        )

    rain_by_day = {
        f"{DAY - timedelta(days=days_ago)} 10:00": days_ago % 3 == 0
        for days_ago in range(63)
    }
    lines = [
        make_receipt_line(transaction_date=day)
        for day, rainy in rain_by_day.items()
        for _ in range(40 if rainy else 10)
    ]
    payloads = [
        make_weather_payload(
            1, day, make_weather_json(sky="Rain" if rainy else "Clear")
        )
        for day, rainy in rain_by_day.items()
    ]
    calls = [make_forecast_call(1, "Rain", "2026-04-21 23:59")]
    with_future_data = predict_units(
        "informed",
        [*lines, make_receipt_line(quantity=5000, transaction_date="2026-04-21 00:00")],
        [
            *payloads,
            make_weather_payload(1, "2026-04-21 00:00", make_weather_json(temp=30)),
        ],
        [*calls, make_forecast_call(2, "Clear", "2026-04-22 00:00")],
    )
    assert (
        with_future_data
        == predict_units("blind", lines, payloads, calls)
        == [(pytest.approx(200, rel=0.03),)]
    )


def test_product_demand_does_not_materialize_days_per_plan_date_and_category(
    spark, warehouse, tmp_path, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(product_demand, "materialize", materialize_and_count)
    days = [f"{DAY - timedelta(days=days_ago)} 10:00" for days_ago in range(1, 29)]
    products = [make_product(n, f"Category {n}") for n in (1, 2, 3)]
    lines = [
        make_receipt_line(transaction_date=day, product_id=n)
        for day in days
        for n in (1, 2, 2, 3, 3, 3)
    ]
    data_dir = write_inputs(
        tmp_path / "inputs",
        stores=[make_store(1)],
        products=products,
        receipt_lines=lines,
    )
    daily_sales_df = product_demand.aggregate_daily_product_sales(
        Feeds.from_folder(spark, data_dir)
    )
    product_demand.fit(
        warehouse,
        daily_sales_df,
        weather_daily(spark, data_dir),
        [DAY, DAY - timedelta(weeks=1)],
    )
    assert collect_sorted_rows(warehouse.demand_levels.read(), "category", "level") == [
        (f"Category {n}", n) for n in (1, 1, 2, 2, 3, 3)
    ]
    assert max(row_counts) == len(days)


def test_order_quantities_cover_target_stock_in_whole_packs(spark):
    # All stock counts after the first two are intentionally invalid or stale.
    count_specs = [
        (1, 2, 6, "20"),
        (2, 50, 6, "20"),
        (1, -4, 0, "20"),
        (1, 99, 12, "10"),
        (1, 99, 1, "25"),
    ]
    stock_counts = [
        (n, 1, *spec[:3], f"2026-04-{spec[3]} 22:00")
        for n, spec in enumerate(count_specs)
    ]
    schema = {"store_id": "bigint", "product_id": "bigint", "predicted_units": "double"}
    demand_df = create_df(
        spark, schema, [(1, product_id, 9.0) for product_id in (1, 2, 3, 4)]
    )
    products_df = create_df(
        spark,
        schemas.PRODUCTS,
        [
            make_product(1),
            make_product(2),
            make_product(3),
            make_product(4, is_active=False),
        ],
    )
    orders_df = order_quantities(
        demand_df,
        create_df(spark, schemas.STOCK_COUNTS, stock_counts),
        products_df,
        NOW,
        safety_factor=2,
    )
    assert collect_sorted_rows(
        orders_df, "product_id", "target_units", "on_hand", "order_packs", "order_units"
    ) == [
        (1, 15, 2, 3, 18),
        (2, 15, 50, 0, 0),
        (3, 15, None, 15, 15),
    ]
