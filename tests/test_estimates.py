"""Test that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from grainwise import quality, retail
from grainwise.quality.relations import CATALOGUE_TABLES
from grainwise.retail.markets import QUANTILES
from tests.support import TABLES, get_generated_tables_dir, query_duckdb


@pytest.fixture(params=["generated", "awkward", "empty"])
def root(request):
    return (
        get_generated_tables_dir("sf0.1")
        if request.param == "generated"
        else request.getfixturevalue(request.param)
    )


def count_keys(root, table, column):
    return Counter(
        pq.read_table(f"{root}/{table}.parquet")[column].drop_null().to_pylist()
    )


def test_fanout_estimates(spark, root):
    estimates = quality.fanout_estimates(spark, root).collect()
    assert len(estimates) == 10
    for row in estimates:
        counts = count_keys(root, row.table_name, row.column_name)
        assert row.child_rows == counts.total()
        assert row.distinct_parents == pytest.approx(len(counts), rel=0.03)
        assert row.mean_fanout == (
            row.child_rows / row.distinct_parents if counts else None
        )


def test_hot_join_keys(spark, root):
    reported_rows = quality.hot_join_keys(spark, root).collect()
    assert not {row.table_name for row in reported_rows} & set(CATALOGUE_TABLES)
    for table in set(TABLES) - set(CATALOGUE_TABLES):
        for field in TABLES[table].foreign_keys:
            counts = count_keys(root, table, field.name)
            row_count = counts.total()
            hot_keys = {
                row.key_value: row
                for row in reported_rows
                if row[:2] == (table, field.name)
            }
            assert {
                key for key, count in counts.items() if count >= 0.02 * row_count
            } <= set(hot_keys)
            for key, row in hot_keys.items():
                assert (
                    counts[key] >= 0.015 * row_count and row.non_null_rows == row_count
                )
                assert abs(row.row_estimate - counts[key]) <= 0.002 * row_count


def test_order_total_quantiles(spark, root):
    exact_totals_sql = """
        SELECT channel, sum(quantity * unit_price::DECIMAL(38, 2)) AS total
        FROM (SELECT DISTINCT * FROM retail_orders) JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
        GROUP BY order_id, channel HAVING total IS NOT NULL ORDER BY total"""
    totals_by_channel = defaultdict(list)
    for order in query_duckdb(root, exact_totals_sql).to_pylist():
        totals_by_channel[order["channel"]].append(order["total"])
    quantiles = retail.order_total_quantiles(spark, root).collect()
    assert {row.channel: row.order_count for row in quantiles} == {
        name: len(totals) for name, totals in totals_by_channel.items()
    }
    for row in quantiles:
        totals, rank_tolerance = (
            totals_by_channel[row.channel],
            0.001 * row.order_count + 1,
        )
        for name, fraction in QUANTILES.items():
            assert row[name] in totals
            min_rank = bisect_left(totals, row[name]) + 1
            max_rank = bisect_right(totals, row[name])
            assert (
                min_rank - rank_tolerance
                <= fraction * len(totals)
                <= max_rank + rank_tolerance
            )
