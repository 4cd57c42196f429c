"""Round-trip tests for CSV files, the data lake and a database."""

import csv
import json
import random
import uuid
from datetime import date
from pathlib import Path

import pytest

from raincheck import schemas
from raincheck.jobs.reports import export_daily_report
from raincheck.plans.till_records import parse_till_records
from raincheck.sources import csv_files, lake
from tests.awkward_rows import DOCUMENTS, EDGE_CASE_STRINGS
from tests.support import (
    DAY,
    NOW,
    get_data_file_mtimes,
    create_df,
    make_receipt_line,
    make_weather_payload,
    collect_sorted_rows,
    settings,
    values,
)

OTHER_DAY = date(2026, 4, 19)


def generate_csv_fuzz_texts(alphabet, count=1500):
    """Generate short random strings from an alphabet to exercise CSV special characters."""
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def make_mart_row(store_id, day=DAY, **overrides):
    return {
        "report_date": day,
        "store_id": store_id,
        "city_name": "A",
        "store_name": "B",
        "total_sales": 1,
    } | overrides


def test_sales_csv_round_trip_preserves_rows(spark, tmp_path):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        *generate_csv_fuzz_texts('a,"\\ \t\r\n#я\0\ufeff'),
    ]
    data = [
        make_receipt_line(
            transaction_id=text, transaction_date="2026-04-20 10:00:00.000001"
        )
        for text in texts
    ]
    sales_df = create_df(spark, schemas.SALE, [*data, {}, {}])
    csv_files.export_sales(sales_df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        csv_files.read_sales(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(sales_df)
    assert all(
        path.read_text().startswith(",".join(schemas.SALE) + "\n")
        for path in tmp_path.rglob("part-*")
    )


def test_import_preserves_quoted_transaction_ids(spark):
    texts = generate_csv_fuzz_texts("a,\"\\ \t#я'")
    records = [
        '"' + text.replace('"', '""') + '",1,2,3,4,2026-04-20 10:00:00'
        for text in texts
    ]
    lines_df = create_df(
        spark,
        schemas.SALES_CSV_LINES,
        [("file", n, text, NOW) for n, text in enumerate(records, start=2)],
    )
    assert collect_sorted_rows(
        parse_till_records(lines_df), "line_no", "transaction_id"
    ) == list(enumerate(texts, start=2))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "long.csv": [f"строка {n}" if n % 7 else "" for n in range(1, 500)],
        "short.csv": ["only"],
    }
    for name, texts in contents.items():
        (tmp_path / name).write_text("\r\n".join(texts), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        actual = collect_sorted_rows(
            csv_files.read_text_lines(spark, str(tmp_path), NOW),
            "source_file",
            "line_no",
            "line_text",
        )
    expected = [
        (name, n, text)
        for name, texts in contents.items()
        for n, text in enumerate(texts, start=1)
    ]
    assert [(Path(path).name, n, text) for path, n, text in actual] == expected


def test_report_is_sorted_across_files_and_rerun_overwrites_only_its_partition(
    spark, warehouse
):
    names = [
        (city, name)
        for city in ("b", "Я", "B", "🌧", "～")
        for name in generate_csv_fuzz_texts("abЯ ,", 40)
    ]
    data = [
        make_mart_row(n, city_name=city, store_name=name)
        for n, (city, name) in enumerate(names)
    ]
    warehouse.mart.append(
        create_df(spark, schemas.MART, [*data, make_mart_row(1, OTHER_DAY)])
    )
    other_report = export_daily_report(warehouse, OTHER_DAY, warehouse.exports)
    original_mtimes = get_data_file_mtimes(other_report.file_url)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for _ in range(2):
            status = export_daily_report(warehouse, DAY, warehouse.exports)

    assert status == (
        "success",
        f"{warehouse.exports}/daily_reports/year=2026/month=04/day=20",
        len(names),
        DAY,
    )
    part_files = sorted(Path(status.file_url).glob("part-*"))
    exported_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text(encoding="utf-8").splitlines())
    ]
    assert len(part_files) > 1
    assert [(row["city_name"], row["store_name"]) for row in exported_rows] == sorted(
        names
    )
    assert get_data_file_mtimes(other_report.file_url) == original_mtimes


def test_report_export_skips_empty_day(warehouse):
    assert export_daily_report(warehouse, DAY, warehouse.exports) == (
        "no_data",
        None,
        0,
        DAY,
    )
    assert not Path(warehouse.exports).exists()


def test_lake_preserves_raw_text_and_appends_late_payloads_idempotently(
    spark, tmp_path
):
    data = [
        make_weather_payload(n, "2026-04-05 07:59:59.999999", text)
        for n, text in enumerate([*DOCUMENTS, *EDGE_CASE_STRINGS])
    ]
    lake.archive(create_df(spark, schemas.WEATHER_RAW, data[:10]), str(tmp_path))
    original_mtimes = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        lake.archive(create_df(spark, schemas.WEATHER_RAW, data), str(tmp_path))

    partition_path = "weather/year=2026/month=04/day=05/hour=07"
    expected = [(row["ingestion_id"], row["raw_json"], partition_path) for row in data]
    assert (
        collect_sorted_rows(
            lake.read_archive(spark, str(tmp_path)),
            "ingestion_id",
            "raw_json",
            "lake_folder",
        )
        == expected
    )
    assert values(lake.read_documents(spark, str(tmp_path)), "raw_json") == sorted(
        row["raw_json"] for row in data
    )
    assert original_mtimes.items() < get_data_file_mtimes(tmp_path).items()


def test_reads_one_document_per_file(spark, tmp_path):
    text = json.dumps({"name": "Нортхэм"}, indent=2, ensure_ascii=False)
    (tmp_path / "hour=07").mkdir()
    (tmp_path / "hour=07" / "city.json").write_text(text, encoding="utf-8")
    assert collect_sorted_rows(
        lake.read_documents(spark, str(tmp_path), one_per_file=True)
    ) == [(text,)]
