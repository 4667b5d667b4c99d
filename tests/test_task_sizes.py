"""Test that larger tables are processed in more tasks with the same results. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from grainwise import ledger, load_dataset, plans, retail, streaming
from grainwise.datasets import LEDGER, RETAIL
from grainwise.operators.skew import HOT_KEY_ROWS_CONF
from grainwise.operators.spread import TASK_BYTES_CONF, repartition_for_grouping
from grainwise.plans import screening
from grainwise.registry import get_reference_sql
from grainwise.retail.revenue import get_orders_with_totals
from grainwise.sources.tables import open_dataset, open_extracts
from tests.support import assert_matches_sql, assert_same_rows, settings, write_extracts

SHUFFLE_PARTITIONS = 4


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    accounts = [(key, "Holder", "current", "2024-01-01") for key in range(50)]
    merchants = [(key, "Shop", "food") for key in range(40)]
    transactions = [
        (
            key,
            key % 51,
            key % 40 or None,
            f"{key}.50",
            "card",
            "2024-02-01",
            "completed",
        )
        for key in range(600)
    ]
    order_items = [
        (key, key % 205 or None, key % 2, 1 + key % 3, f"{key}.25")
        for key in range(900)
    ]
    return write_extracts(
        tmp_path_factory.mktemp("larger"),
        ledger_accounts=accounts,
        ledger_merchants=merchants,
        ledger_transactions=transactions + transactions[:20],
        later_ledger_accounts=accounts[1:],
        later_ledger_merchants=merchants,
        later_ledger_transactions=transactions[30:],
        retail_orders=[
            (key, key % 9, "2024-03-01", "paid", "web") for key in range(200)
        ],
        retail_order_items=order_items + order_items[:20],
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark, {TASK_BYTES_CONF: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def get_repartition_keys(df):
    """Return the first partitioning key of each hash shuffle with more partitions than the session default."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+).*?, (\d+)\)", plan)
    return [
        key
        for key, num_partitions in shuffles
        if int(num_partitions) > SHUFFLE_PARTITIONS
    ]


def test_hot_key_is_aggregated_before_shuffle(spark):
    assert get_repartition_keys(
        repartition_for_grouping(spark.range(5000), ["id"])
    ) == ["id"]
    assert (
        get_repartition_keys(
            repartition_for_grouping(
                spark.range(5000).selectExpr("least(id, 1000) AS id"), ["id"]
            )
        )
        == []
    )


def test_large_micro_batch_ingestion_scales_out(spark, root):
    stored_df = streaming.stream_checked_ledger(spark, root)
    assert len(stored_df.inputFiles()) > SHUFFLE_PARTITIONS
    assert_matches_sql(
        stored_df, root, get_reference_sql(streaming.stream_checked_ledger)
    )


def test_order_total_aggregation_scales_out(spark, root):
    totals_df = get_orders_with_totals(open_extracts(spark, root, RETAIL), "channel")
    assert set(get_repartition_keys(totals_df)) == {"order_id"}
    quantiles = retail.order_total_quantiles(spark, root).collect()
    with settings(spark, {TASK_BYTES_CONF: "1000000"}):
        assert_same_rows(quantiles, retail.order_total_quantiles(spark, root))


def test_reload_validation_scales_out_even_with_broadcast_parents(
    spark, root, warehouse
):
    load_dataset(spark, root, LEDGER, warehouse)
    initial_df = open_dataset(spark, warehouse, LEDGER).rows("transactions")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        load_dataset(spark, root, LEDGER, warehouse)
    reloaded_df = open_dataset(spark, warehouse, LEDGER).rows("transactions")
    assert (
        min(len(initial_df.inputFiles()), len(reloaded_df.inputFiles()))
        > SHUFFLE_PARTITIONS
    )
    assert_same_rows(reloaded_df, initial_df)
    assert_same_rows(
        reloaded_df.select("transaction_id"),
        [(key,) for key in range(600) if key % 51 < 50],
    )


@pytest.fixture
def screened_by(monkeypatch):
    """Record the `get_repartition_keys` result for every table validated by `screening.screen`."""
    keys, original_screen = [], screening.screen

    def screen_spy(*args):
        df = original_screen(*args)
        keys.extend(get_repartition_keys(df))
        return df

    monkeypatch.setattr(screening, "screen", screen_spy)
    return keys


def test_load_primary_and_foreign_key_checks_scale_out(spark, root, screened_by):
    assert_matches_sql(
        ledger.load_ledger(spark, root), root, get_reference_sql(ledger.load_ledger)
    )
    assert {"transaction_id", "account_id", "merchant_id"} <= set(screened_by)


def test_strict_load_validation_scales_out(spark, root, screened_by):
    assert_matches_sql(
        plans.strict_load_drill(spark, root),
        root,
        get_reference_sql(plans.strict_load_drill),
    )
    assert screened_by.count("transaction_id") == 2


@pytest.mark.parametrize("frequent_key", [7, None])
def test_strict_load_validation_scales_out_despite_hot_key(
    spark, tmp_path, screened_by, frequent_key
):
    keys = [*range(4000), *[frequent_key] * 2000]
    transactions = [
        (key, 1, None, "1.50", "card", "2024-02-01", "completed") for key in keys
    ]
    root = write_extracts(
        tmp_path,
        ledger_accounts=[(1, "Holder", "current", "2024-01-01")],
        ledger_transactions=transactions,
    )
    assert_matches_sql(
        plans.strict_load_drill(spark, root),
        root,
        get_reference_sql(plans.strict_load_drill),
    )
    assert screened_by.count("transaction_id") == 2


@pytest.fixture
def busy_account(spark, tmp_path):
    """Yield the path of a skewed ledger, sized for dozens of tasks, where one account has 600 of 8,000 transactions."""
    account_ids = [0] * 600 + [1 + key % 999 for key in range(7400)]
    transactions = [
        (key, account_id, key % 1001, "1.50", "card", "2024-02-01", "completed")
        for key, account_id in enumerate(account_ids)
    ]
    root = write_extracts(
        tmp_path,
        ledger_accounts=[
            (key, "Holder", "current", "2024-01-01") for key in range(1000)
        ],
        ledger_merchants=[(key, "Shop", "food") for key in range(1000)],
        ledger_transactions=transactions,
    )
    task_bytes = (tmp_path / "ledger_transactions.parquet").stat().st_size // 30
    with settings(spark, {TASK_BYTES_CONF: str(task_bytes), HOT_KEY_ROWS_CONF: "50"}):
        yield root


@pytest.fixture
def fullest_tasks(monkeypatch):
    """Record the row count of the largest join partition for each foreign key check."""
    max_row_counts = []
    original_lookup = screening.lookup

    def lookup_spy(*args, **kwargs):
        df = original_lookup(*args, **kwargs)
        max_row_counts.append(
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return df

    monkeypatch.setattr(screening, "lookup", lookup_spy)
    return max_row_counts


def test_load_splits_skewed_account_across_partitions(
    spark, busy_account, fullest_tasks
):
    assert_matches_sql(
        ledger.load_ledger(spark, busy_account),
        busy_account,
        get_reference_sql(ledger.load_ledger),
    )
    assert max(fullest_tasks) < 600


def test_strict_load_splits_skewed_account_across_partitions(
    spark, busy_account, fullest_tasks
):
    assert_matches_sql(
        plans.strict_load_drill(spark, busy_account),
        busy_account,
        get_reference_sql(plans.strict_load_drill),
    )
    assert len(fullest_tasks) == 4 and max(fullest_tasks) < 600


def test_delivery_diff_scales_out(spark, root):
    changes_df = plans.delivery_changes(spark, root)
    assert "row_key" in get_repartition_keys(changes_df)
    assert_matches_sql(changes_df, root, get_reference_sql(plans.delivery_changes))


def test_revenue_reconciliation_scales_out(spark, root):
    reconciliation_df = retail.revenue_reconciliation(spark, root)
    assert {"order_item_id", "id"} <= set(get_repartition_keys(reconciliation_df))
    assert_matches_sql(
        reconciliation_df, root, get_reference_sql(retail.revenue_reconciliation)
    )


def test_natural_key_check_scales_out(spark, root):
    violations_df = retail.check_natural_key(spark, root)
    assert get_repartition_keys(violations_df) == ["order_id"]
    assert_matches_sql(violations_df, root, get_reference_sql(retail.check_natural_key))
