"""Streaming feeds and jobs for the built-in datasets.

Each `stream_` job processes all available files and returns its output table. Pass a `target`
folder to persist the table between runs; subsequent runs then read only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from grainwise.datasets import CLINIC, LEDGER, RETAIL
from grainwise.datasets.clinic import APPOINTMENT_EVENTS
from grainwise.datasets.ledger import ACCOUNTS, MERCHANTS, SETTLED_STATUS, TRANSACTIONS
from grainwise.datasets.retail import ORDER_ITEMS
from grainwise.functions.money import line_amount, signed_amount_aggregates, total
from grainwise.functions.temporal import parse_date, parse_sql, parse_time
from grainwise.operators.key_ranges import compute_key_ranges
from grainwise.plans.screening import (
    RuleViolation,
    as_parents,
    check_rules,
    build_not_null_rules,
    refuse,
)
from grainwise.sources.store import Store
from grainwise.sources.tables import open_extracts
from grainwise.streaming.feed import Feed, process_available
from grainwise.streaming.upsert import IncrementalAggregate


def _build_parse_rules(column: str, value_type: str) -> list[RuleViolation]:
    return [
        *build_not_null_rules([column]),
        RuleViolation(
            f"{parse_sql(column, value_type)} IS NULL", "unfit_value", column
        ),
    ]


def validated_ledger_feed(spark: SparkSession, root: str) -> Feed:
    """Transactions that have their required columns, a known account and a known merchant or none."""
    ledger = open_extracts(spark, root, LEDGER)

    def validate_transactions(df: DataFrame, probe_df: DataFrame) -> DataFrame:
        parents = {
            table.name: as_parents(ledger.delivered(table.name), table.key)
            for table in (ACCOUNTS, MERCHANTS)
        }
        return check_rules(df, TRANSACTIONS, parents, probe_df)

    return Feed(
        "checked_ledger",
        LEDGER,
        TRANSACTIONS,
        "transaction_id",
        check=validate_transactions,
    )


def daily_amounts_feed() -> Feed:
    """Build a feed that aggregates signed amounts by day, updating a day whenever a completed transaction arrives."""
    day = parse_date("transaction_date")
    summary = IncrementalAggregate(
        "daily_signed_amounts",
        grain="One day with a completed transaction.",
        key="day",
        summarise=lambda df: df.groupBy(day.alias("day")).agg(
            count("*").alias("transaction_count"), *signed_amount_aggregates()
        ),
        merge=[
            F.sum(name).alias(name)
            for name in ("transaction_count", "credits", "debits", "net", "volume")
        ],
    )
    return Feed(
        summary.name,
        LEDGER,
        TRANSACTIONS,
        "transaction_id",
        where=col("status") == SETTLED_STATUS,
        check=lambda df, _: refuse(df, _build_parse_rules("transaction_date", "date")),
        summary=summary,
    )


def customer_revenue_feed(spark: SparkSession, root: str) -> Feed:
    """Build a feed of line count and revenue per customer. A line counts only if its order exists when it arrives."""
    retail = open_extracts(spark, root, RETAIL)
    merge_exprs = [
        F.sum("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
    ]

    def aggregate_by_customer(lines_df: DataFrame) -> DataFrame:
        orders_df = retail.rows(
            "orders", where=compute_key_ranges(lines_df, "order_id").contain("order_id")
        )
        order_totals_df = lines_df.groupBy("order_id").agg(
            count("*").alias("line_count"), total(line_amount()).alias("revenue")
        )
        return (
            order_totals_df.join(orders_df, "order_id")
            .groupBy("customer_id")
            .agg(*merge_exprs)
        )

    summary = IncrementalAggregate(
        "customer_revenue",
        "One customer with an order line.",
        "customer_id",
        aggregate_by_customer,
        merge_exprs,
    )
    return Feed(summary.name, RETAIL, ORDER_ITEMS, "order_item_id", summary=summary)


def appointment_state_feed() -> Feed:
    """Build a feed that tracks each appointment's first event time and latest event. Invalid events are quarantined."""
    event_time = parse_time("event_time")
    validation_rules = [
        *build_not_null_rules(["appointment_id", "event_type"]),
        *_build_parse_rules("event_time", "time"),
    ]
    summary = IncrementalAggregate(
        "appointment_state",
        grain="One appointment with a usable event.",
        key="appointment_id",
        summarise=lambda df: (
            df.withColumn("time", event_time)
            .groupBy("appointment_id")
            .agg(
                count("*").alias("event_count"),
                F.min("time").alias("first_time"),
                F.max(struct("time", "event_id", "event_type")).alias("latest"),
            )
        ),
        merge=[
            F.sum("event_count").alias("event_count"),
            F.min("first_time").alias("first_time"),
            F.max("latest").alias("latest"),
        ],
    )
    return Feed(
        summary.name,
        CLINIC,
        APPOINTMENT_EVENTS,
        "appointment_id",
        check=lambda df, _: refuse(df, validation_rules),
        summary=summary,
    )


def _process_and_read(
    spark: SparkSession, root: str, target: str | None, feed: Feed
) -> DataFrame:
    return feed.read(process_available(Store(spark, target), root, feed))


def stream_checked_ledger(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Incrementally load validated transactions, storing each exactly once."""
    return _process_and_read(spark, root, target, validated_ledger_feed(spark, root))


def stream_daily_signed_amounts(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Incrementally update daily credits, debits, net and volume, including late-arriving transactions."""
    return _process_and_read(spark, root, target, daily_amounts_feed())


def stream_customer_revenue(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each customer's line count and billed revenue as order lines arrive."""
    return _process_and_read(spark, root, target, customer_revenue_feed(spark, root))


def stream_appointment_state(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Track each appointment's latest lifecycle state from an out-of-order event log.

    Ties within a minute are broken by the highest event id (nulls lowest), then by the highest event type.
    """
    state_df = _process_and_read(spark, root, target, appointment_state_feed())
    return state_df.select(
        "appointment_id",
        "event_count",
        "first_time",
        col("latest.time").alias("last_time"),
        col("latest.event_type").alias("last_event_type"),
    )
