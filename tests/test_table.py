from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from raincheck.operators.merge import take
from raincheck.sources import scratch
from raincheck.sources.table import TableLayout, Table
from tests.support import get_data_file_mtimes, create_df, collect_sorted_rows

SCHEMA = {"key": "int", "value": "string", "day": "date"}
MONDAY = date(2026, 4, 20)
TUESDAY = date(2026, 4, 21)
EXISTING_ROWS = [(1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", TUESDAY)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), TableLayout("things", SCHEMA, ("day",), keys=("key",))
    )
    assert collect_sorted_rows(table.read()) == []
    table.append(create_df(spark, SCHEMA, EXISTING_ROWS))
    return table


def test_read_returns_only_requested_partitions(spark, table):
    table.append(create_df(spark, SCHEMA, [(4, "undated", None)]))
    assert collect_sorted_rows(table.read([MONDAY, None, date(2000, 1, 1)]), "key") == [
        (1,),
        (4,),
    ]
    assert collect_sorted_rows(table.read([])) == []


def test_append_new_skips_existing_keys_including_null(spark, table):
    mtimes_before = get_data_file_mtimes(table.path)
    for _ in range(2):
        table.append_new(
            create_df(spark, SCHEMA, [(1, "again", MONDAY), (None, "new", None)])
        )
    assert collect_sorted_rows(table.read()) == [(None, "new", None), *EXISTING_ROWS]
    assert mtimes_before.items() <= get_data_file_mtimes(table.path).items()


def test_upsert_does_not_rewrite_other_partitions_and_clears_journal(
    spark, table, tmp_path
):
    monday_mtimes = get_data_file_mtimes(f"{table.path}/day={MONDAY}")
    table.upsert(
        create_df(spark, SCHEMA, [(2, None, TUESDAY)]), take("value"), [TUESDAY]
    )
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    assert get_data_file_mtimes(f"{table.path}/day={MONDAY}") == monday_mtimes
    assert not get_data_file_mtimes(tmp_path / "_journal")


@pytest.mark.parametrize("days", [None, [MONDAY, TUESDAY]])
def test_upsert_can_move_last_row_out_of_partition(spark, table, days):
    table.upsert(
        create_df(spark, SCHEMA, [(1, "moved", TUESDAY)]), take("value", "day"), days
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path))
        == [(1, "moved", TUESDAY), *EXISTING_ROWS[1:]]
    )


@pytest.mark.parametrize("kept", [[], [1], [4], [5]])
def test_rewrite_clears_only_partitions_with_no_remaining_rows(spark, table, kept):
    table.append(
        create_df(spark, SCHEMA, [(4, "undated", None), (5, "far ahead", date.max)])
    )
    table.rewrite(lambda df: df.filter(df["key"].isin(kept)), shrinks=True)
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in kept]


def test_crash_before_clearing_partition_does_not_restore_deleted_rows(
    spark, table, monkeypatch
):
    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_empty", crash)
        table.rewrite(lambda df: df.filter("key = 3"), shrinks=True)
    assert collect_sorted_rows(table.read(), "key") == [(3,)]
    table.recover()
    assert collect_sorted_rows(spark.read.parquet(table.path), "key") == [(3,)]


def test_replace_partition_rejects_path_traversal(spark, table):
    with pytest.raises(ValueError, match="plain name"):
        table.replace_partition("x/../..", create_df(spark, SCHEMA, []))


@pytest.mark.parametrize("day", [TUESDAY, date(2030, 1, 1)])
def test_upsert_rejects_invalid_batches_atomically(spark, table, day):
    with pytest.raises(Exception, match="key occurs twice"):
        table.upsert(
            create_df(spark, SCHEMA, [(8, "x", day), (9, "x", day), (9, "x", day)]),
            take("value"),
            [day],
        )
    with pytest.raises(Exception, match="outside the days"):
        table.upsert(
            create_df(spark, SCHEMA, [(8, "x", day), (9, "x", MONDAY)]),
            take("value"),
            [day],
        )
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_crash_during_overwrite_causes_no_data_loss(spark, table, monkeypatch):
    def crash_mid_write(*_):
        for path in Path(f"{table.path}/day={TUESDAY}").glob("part-*"):
            path.write_bytes(b"")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", crash_mid_write)
        table.upsert(
            create_df(spark, SCHEMA, [(2, "first", TUESDAY)]), take("value"), [TUESDAY]
        )

    assert collect_sorted_rows(table.read(), "key", "value") == [
        (1, "a"),
        (2, "first"),
        (3, "c"),
    ]
    assert (
        collect_sorted_rows(table.read_since(TUESDAY), "key")
        == collect_sorted_rows(table.read([TUESDAY]), "key")
        == [(2,), (3,)]
    )

    table.upsert(
        create_df(spark, SCHEMA, [(4, "second", TUESDAY)]), take("value"), [TUESDAY]
    )
    table.recover()
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (1, "a"),
        (2, "first"),
        (3, "c"),
        (4, "second"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)
