"""Tests for tuning the shuffle partition count based on input file size."""

import pytest

from raincheck.sources.sizing import INITIAL_PARTITIONS, tune_shuffle_partitions


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write two Parquet files of about 5 MB each to a path that requires URI escaping."""
    path = f"{tmp_path_factory.mktemp('sized')}/100% of a+b"
    spark.range(1_200_000, numPartitions=2).selectExpr(
        "xxhash64(id) AS noise"
    ).write.parquet(path)
    return path


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def test_partition_count_scales_with_input_and_never_decreases(session, folder):
    partition_counts = []
    for path in (f"{folder}/part-00000*", folder, f"{folder}/part-00000*"):
        tune_shuffle_partitions(session.read.parquet(path))
        partition_counts.append(session.conf.get(INITIAL_PARTITIONS))
    assert partition_counts == ["2", "3", "3"]


def test_tuning_is_noop_when_session_has_enough_partitions(session, folder):
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session.read.parquet(folder))
    assert session.conf.get(INITIAL_PARTITIONS) is None


def test_tuning_is_noop_without_input_files(session):
    tune_shuffle_partitions(session.range(10**12))
    assert session.conf.get(INITIAL_PARTITIONS) is None
