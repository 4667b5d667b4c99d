from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from grainwise import (
    DeclarationError,
    ExtractError,
    View,
    clinic,
    ledger,
    load_dataset,
    open_dataset,
    retail,
)
from grainwise.datasets import CLINIC, LEDGER, RETAIL
from grainwise.plans import run_sql
from tests.sample import SAMPLE_ROWS
from tests.support import write_rows


def test_views_are_registered_with_comments_in_dataset_namespace(spark, sample):
    retail.order_fanout(spark, sample)
    clinic.appointment_fanout(spark, sample)
    for dataset, joined_row_count in ((RETAIL, 15), (CLINIC, 14)):
        namespace = open_dataset(spark, sample, dataset).namespace
        view = spark.catalog.getTable(f"{namespace}.fanout")
        assert view.tableType == "VIEW" and "inflates" in view.description
        assert (
            spark.sql(f"SELECT max(value) FROM {namespace}.fanout").first()[0]
            == joined_row_count
        )


def test_tables_are_registered_with_grain_and_column_comments(spark, sample):
    tables = open_dataset(spark, sample, RETAIL)
    tables.register()
    products_table = f"{tables.namespace}.products"
    assert (
        spark.catalog.getTable(products_table).description
        == RETAIL.table("products").grain
    )
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(products_table)
    }
    assert "Today's catalogue price" in comments["unit_price"]


def test_views_reflect_base_table_changes(spark, tmp_path):
    write_rows(
        tmp_path / "retail_orders.parquet",
        "retail_orders",
        SAMPLE_ROWS["retail_orders"],
    )
    order_items_dir = tmp_path / "retail_order_items.parquet"
    write_rows(
        order_items_dir / "1.parquet", "retail_order_items", [(1, 1, 1, 1, "1.00")]
    )
    assert retail.customer_revenue(spark, str(tmp_path)).collect() == [(1, 1)]
    write_rows(
        order_items_dir / "2.parquet",
        "retail_order_items",
        [(1, 1, 1, 1, "1.00"), (2, 2, 1, 2, "2.00")],
    )
    namespace = open_dataset(spark, str(tmp_path), RETAIL).namespace
    spark.catalog.refreshTable(f"{namespace}.order_items")
    assert spark.table(f"{namespace}.customer_revenue").collect() == [(1, 5)]
    write_rows(
        order_items_dir / "3.parquet", "retail_order_items", [(3, 2, 1, 1, "2.00")]
    )
    assert retail.customer_revenue(spark, str(tmp_path)).collect() == [(1, 7)]


def test_custom_view_can_reference_declared_views_and_be_replaced(spark, sample):
    tables = open_dataset(spark, sample, RETAIL)
    for agg_func, expected_revenue in (("max", "2752.30"), ("min", "39.90")):
        query = f"SELECT {agg_func}(revenue) AS r FROM {{customer_revenue}}"
        tables.view(View("extreme", "One customer's revenue.", query))
        assert spark.table(f"{tables.namespace}.extreme").first().r == Decimal(
            expected_revenue
        )


@pytest.mark.parametrize(
    "typed", [retail.orders_typed, ledger.transactions_typed, clinic.appointments_typed]
)
def test_strict_typed_views_fail_on_invalid_text(spark, sample, awkward, typed):
    assert typed(spark, sample, strict=True).collect() == typed(spark, sample).collect()
    with pytest.raises(SparkRuntimeException, match="is not a valid yyyy-MM-dd"):
        typed(spark, awkward, strict=True).collect()


def test_strict_typed_view_allows_nulls(spark, awkward):
    assert (
        retail.orders_typed(spark, awkward, strict=True)
        .filter("order_id = 17")
        .first()
        .order_date
        is None
    )


def test_run_sql_resolves_names_within_one_published_dataset(spark, sample, warehouse):
    load_dataset(spark, sample, LEDGER, warehouse)
    statement = "SELECT count_if(day(transaction_date) = 1) FROM transactions_typed JOIN accounts USING (account_id)"
    assert run_sql(spark, warehouse, "ledger", statement).first()[0] == 2
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(spark, warehouse, "ledger", "SELECT * FROM orders")
    assert spark.catalog.currentDatabase() == "default"


def test_view_fails_when_source_extract_is_missing(spark, tmp_path):
    with pytest.raises(ExtractError, match="missing"):
        retail.customer_revenue(spark, str(tmp_path))


def test_load_does_not_drop_managed_table_with_same_name(spark, sample, warehouse):
    spark.sql("CREATE DATABASE ledger")
    spark.range(7).write.saveAsTable("ledger.accounts")
    load_dataset(spark, sample, LEDGER, warehouse)
    assert spark.table("ledger.accounts").count() == 7


def test_custom_view_cannot_reuse_declared_name(spark, sample):
    with pytest.raises(DeclarationError, match="already declares 'orders'"):
        open_dataset(spark, sample, RETAIL).view(
            View("orders", "Not the orders.", "SELECT * FROM {customers}")
        )
