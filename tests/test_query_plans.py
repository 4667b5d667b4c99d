"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

import pytest

from grainwise import clinic, ledger, load_dataset, quality, retail
from grainwise.datasets import RETAIL
from grainwise.plans import screening
from tests.support import count_spark_jobs, settings

FULL_PLAN_NO_BROADCAST_CONF = {
    "spark.sql.maxMetadataStringLength": "999",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan(spark, sample, capsys):
    def explain(job, root=sample):
        with settings(spark, FULL_PLAN_NO_BROADCAST_CONF):
            job(spark, root).explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan_text):
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan_text))


def test_customer_revenue_prunes_columns_and_shuffles_orders_once(plan):
    plan_text = plan(retail.customer_revenue)
    assert set(re.findall(r"ReadSchema: (\S+)", plan_text)) == {
        "struct<order_id:bigint,customer_id:bigint>",
        "struct<order_item_id:bigint,order_id:bigint,quantity:int,unit_price:decimal(10,2)>",
    }
    assert get_shuffle_keys(plan_text) == [
        "customer_id",
        "order_id",
        "order_id",
        "order_item_id",
    ]


def test_published_tables_are_not_deduplicated_again(spark, sample, warehouse, plan):
    load_dataset(spark, sample, RETAIL, warehouse)
    assert "order_item_id" not in plan(retail.customer_revenue, warehouse)
    assert get_shuffle_keys(plan(retail.total_revenue, warehouse)) == []


@pytest.mark.parametrize(
    "job",
    [ledger.signed_amounts, ledger.check_ledger_totals, ledger.net_by_status_scope],
)
def test_ledger_metrics_use_single_scan(plan, job):
    assert plan(job).count("FileScan") == 1


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (ledger.signed_amounts, "EqualTo(status,completed)"),
        (ledger.account_balances, "EqualTo(status,completed)"),
        (ledger.transfer_offsets, "EqualTo(transaction_type,transfer)"),
        (retail.active_products, "EqualTo(is_active,1)"),
        (clinic.status_event_mismatches, "In(event_type"),
    ],
)
def test_filters_are_pushed_down(plan, job, pushed):
    assert pushed in plan(job)


@pytest.mark.parametrize(
    "job", [retail.order_fanout, quality.relation_profiles, quality.fanout_estimates]
)
def test_fanout_is_measured_without_joining(plan, job):
    assert "Join" not in plan(job)


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan(retail.top_products_per_category)
    )
    assert "TakeOrderedAndProject" in plan(retail.revenue_ranking_page)


def test_primary_key_check_does_not_shuffle_full_rows(plan):
    assert "Exchange" not in plan(quality.check_primary_keys)


def test_foreign_key_check_triggers_no_eager_jobs(spark, awkward, as_if_large):
    assert (
        count_spark_jobs(spark, lambda: quality.check_foreign_keys(spark, awkward)) == 0
    )


def test_each_table_is_sampled_once_across_joins(spark, awkward, as_if_large):
    tables_with_foreign_keys, jobs_per_sample = 3, 4
    job_count = count_spark_jobs(spark, lambda: retail.wide_order_lines(spark, awkward))
    assert job_count <= tables_with_foreign_keys * jobs_per_sample


def test_load_validates_each_table_once(spark, sample, monkeypatch):
    validated_tables = []
    original_screen = screening.screen
    monkeypatch.setattr(
        screening,
        "screen",
        lambda *args: validated_tables.append(args[1]) or original_screen(*args),
    )
    load_dataset(spark, sample, RETAIL)
    assert Counter(validated_tables) == Counter(RETAIL.tables)
