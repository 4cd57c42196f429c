"""Larger inputs produce more tasks rather than larger tasks, regardless of core count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from raincheck.jobs import analytics, rollback
from raincheck.operators.projection import conform
from raincheck.plans import mart
from raincheck.queries import mart as mart_queries
from raincheck.queries.analytics import temperature_response
from raincheck.queries.period import NOW
from raincheck.queries.quality import duplicate_sales_keys
from raincheck.session import configure
from raincheck.sources.feeds import INPUT_SCHEMAS, Feeds
from raincheck.sources.warehouse import Warehouse

NUM_LINES = 3_000_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# 1 KB of incompressible synthetic text.
PADDING_EXPR = (
    "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512)))"
)


@pytest.fixture(scope="module")
def many_lines(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many")
    lines_df = spark.range(NUM_LINES, numPartitions=6).selectExpr(
        "xxhash64(id) AS store_id", "xxhash64(id, 1) AS product_id"
    )
    lines_df.write.parquet(f"{data_dir}/receipt_lines.parquet")
    return str(data_dir)


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default partition sizes that plans as if it had one core."""
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", 1)
    return session


@pytest.fixture(scope="module")
def bulky_data(spark, tmp_path_factory):
    """Few lines in 20 MB of files. Each key occurs twice, in two batches."""
    data_dir = str(tmp_path_factory.mktemp("bulky"))
    lines_df = spark.range(20_000, numPartitions=4).selectExpr(
        "string(id div 2) AS transaction_id",
        "(id div 2) % 5000 AS store_id",
        "1 AS product_id",
        "1 AS quantity",
        "10 AS unit_price",
        "timestamp'2026-04-10 10:00:00' AS transaction_date",
        "timestamp'2026-04-10 11:00:00' AS imported_at",
        f"{PADDING_EXPR} AS source_file",
        "if(id % 2 = 0, 'good', 'bad') AS batch_id",
    )
    stores_df = spark.range(5000).selectExpr(
        "id AS store_id",
        "string(id) AS store_name",
        "1 AS city_id",
        "'Town' AS city_name",
        "true AS is_active",
    )
    tables = {"receipt_lines": lines_df, "stores": stores_df}
    for name in (*tables, "products", "weather_raw", "city_aliases"):
        conform(tables.get(name, spark.range(0)), INPUT_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return data_dir


@pytest.fixture
def narrow(spark):
    """Return a session with too few shuffle partitions and a target partition size scaled to the test data."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that patches a transform to record the largest task's share of output rows on each call."""

    def spy_on_transform(module, name):
        transform, max_shares = getattr(module, name), []

        def wrapper(*args):
            df = transform(*args)
            max_shares.append(get_max_task_share(df))
            return df

        monkeypatch.setattr(module, name, wrapper)
        return max_shares

    return spy_on_transform


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_max_task_share(df):
    partition_counts = Counter(
        row[0] for row in df.select(F.spark_partition_id(), F.hash("*")).collect()
    )
    return (
        max(partition_counts.values()) / partition_counts.total()
        if partition_counts
        else 0
    )


def test_scan_partition_size_is_bounded(untuned, many_lines):
    assert (
        get_max_partition_rows(Feeds.from_folder(untuned, many_lines).lines)
        <= NUM_LINES / 3
    )


def test_configure_preserves_explicit_max_partition_bytes(untuned):
    untuned.conf.set(MAX_PARTITION_BYTES_KEY, "256m")
    assert configure(untuned).conf.get(MAX_PARTITION_BYTES_KEY) == "256m"


def test_shuffle_partition_size_is_bounded(untuned, many_lines):
    repartitioned_df = Feeds.from_folder(untuned, many_lines).lines.repartition(
        "store_id", "product_id"
    )
    assert get_max_partition_rows(repartitioned_df) <= NUM_LINES / 3


def test_mart_refresh_distributes_aggregation_across_tasks(narrow, bulky_data, watch):
    max_shares = watch(mart, "daily_assortment")
    refresh_stats_df = mart_queries.mart_refresh_stats(narrow, bulky_data)
    assert sorted(row.rows_affected for row in refresh_stats_df.collect()) == [0, 5000]
    assert 0 < max(max_shares) <= 1 / 3


@pytest.mark.parametrize(
    "query",
    [
        mart_queries.daily_sales_weather,
        mart_queries.mart_weather_patch,
        temperature_response,
    ],
)
def test_queries_distribute_store_day_aggregation_across_tasks(
    narrow, bulky_data, watch, query
):
    max_shares = watch(mart, "daily_takings")
    query(narrow, bulky_data)
    assert 0 < max(max_shares) <= 1 / 3


def test_sales_only_refresh_distributes_aggregation_across_tasks(
    narrow, bulky_data, watch
):
    max_shares = watch(mart, "daily_assortment")
    assert mart_queries.mart_sales_only_refresh(narrow, bulky_data).count() == 5000
    assert 0 < max(max_shares) <= 1 / 3


def test_rollback_distributes_reaggregation_across_tasks(
    narrow, bulky_data, watch, tmp_path
):
    warehouse = Warehouse(narrow, str(tmp_path))
    feeds = Feeds.from_folder(narrow, bulky_data)
    warehouse.staged_sales.append(feeds.lines)
    max_shares = watch(rollback, "daily_assortment")
    affected_counts = rollback.roll_back_batches(
        warehouse, feeds.lines.filter("batch_id = 'bad'"), feeds.products, NOW
    )
    assert affected_counts["staging"] == 10_000
    assert 0 < max(max_shares) <= 1 / 3


def test_reports_distribute_mart_aggregation_across_tasks(narrow, watch, tmp_path):
    warehouse = Warehouse(narrow, str(tmp_path))
    store_days_df = narrow.range(20_000, numPartitions=1).selectExpr(
        "date_add(date'2026-04-10', int(id % 5)) AS report_date",
        "id div 5 AS store_id",
        "string(id div 5) AS store_name",
        "'Town' AS city_name",
        "id AS total_sales",
        f"{PADDING_EXPR} AS top_category",
    )
    warehouse.mart.append(store_days_df)
    max_shares = watch(analytics, "sales_weather_correlation")
    analytics.publish_analytics(warehouse, NOW.date(), warehouse.exports)
    assert 0 < max(max_shares) <= 1 / 3


def test_duplicate_key_check_distributes_counting_across_tasks(narrow, bulky_data):
    duplicates_df = duplicate_sales_keys(narrow, bulky_data)
    assert duplicates_df.filter("line_count = 2").count() == 10_000
    assert get_max_task_share(duplicates_df) <= 1 / 3
