"""Test that retrying a partially completed task does not count or number its rows twice."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from grainwise.datasets.ledger import MERCHANTS
from grainwise.operators.joins import lookup
from grainwise.operators.numbering import with_row_number, with_running_totals
from grainwise.plans.typed_load import load_typed
from grainwise.sources.store import Store
from tests.support import assert_same_rows

ROW_COUNT = 400


@pytest.fixture
def flaky(spark, as_if_large):
    """Return a DataFrame with a skewed `key` whose tasks emit their rows and then fail on the first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id", "least(id % 5, 2) AS key"
    )
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_recorded_row_counts_match_written_files(spark, flaky):
    raw_df = flaky.selectExpr(
        "id AS merchant_id", "'Shop' AS merchant_name", "'food' AS category"
    )
    release = load_typed(Store(spark), MERCHANTS, raw_df)
    assert (
        release.table("merchants").rows
        == release.read("merchants").count()
        == ROW_COUNT
    )


def test_row_numbers_have_no_gaps(flaky):
    assert_same_rows(
        with_row_number(flaky, [col("key")]).select("position"),
        [(index + 1,) for index in range(ROW_COUNT)],
    )


def test_running_totals_count_each_row_once(flaky):
    totals_df = (
        with_running_totals(flaky, {"n": lit(1)}, ["key"], ["id"])
        .filter("key = 2")
        .select("n")
    )
    assert_same_rows(totals_df, [(index + 1,) for index in range(ROW_COUNT * 3 // 5)])


def test_salted_join_keeps_each_row_once(spark, flaky):
    joined_df = lookup(flaky, spark.range(3).toDF("key"), "key")
    assert_same_rows(joined_df.select("id"), [(key,) for key in range(ROW_COUNT)])
