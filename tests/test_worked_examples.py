"""Test jobs against hand-computed results on synthetic data with nulls, ties and duplicates, and check invariants."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from grainwise import clinic, ledger, plans, quality, retail
from grainwise.datasets import RETAIL
from grainwise.session import JobPool
from tests.awkward import EDGE_CASE_ROWS
from tests.sample import SAMPLE_ROWS
from tests.support import assert_same_rows, write_extracts

DELIVERY = {
    "retail_categories": [
        (1, "Root", None),
        (2, "Leaf", 1),
        (3, "Loop", 4),
        (4, "Loop", 3),
        (5, "Stray", 99),
    ],
    "retail_customers": [
        (1, "Ann", None, "FR", "2025-01-31"),
        (2, None, "b@example.org", "FR", "2025-01-02"),
        (3, "Cy", "", "DE", "2025-01-15"),
        (4, "Di", None, "DE", "2025-02-30"),
    ],
    "retail_products": [
        (1, "Pen", 2, "2.00", 1),
        (2, "Ink", 3, "5.00", 0),
        (3, "Cap", 5, "1.00", 1),
    ],
    "retail_orders": [
        *[(1, 1, "2025-02-01", "paid", "web")] * 2,
        (2, 1, "2024-12-30", "cancelled", "web"),
        (3, 2, "2025-02-03", "paid", "web"),
        (4, None, "2025-2-3", "paid", "web"),
        (5, 9, "2025-02-03", "paid", "web"),
    ],
    "retail_order_items": [
        *[(1, 1, 1, 3, "2.50")] * 2,
        (2, 2, 2, 1, "2.50"),
        (3, 3, 3, 4, "1.00"),
        (4, 3, 1, None, "2.00"),
        (5, 4, 1, 1, "1.00"),
        (6, 5, 2, 1, "0.01"),
        (7, 8, 1, 1, "100.00"),
    ],
    "ledger_accounts": [
        (1, "Ann", "current", "2020-01-01"),
        (2, "Bo", "joint", "2020-01-01"),
    ],
    "ledger_merchants": [(1, "Shop", "food")],
    "ledger_transactions": [
        *[(1, 1, None, "10.00", "credit", "2025-01-02", "completed")] * 2,
        (2, 1, 1, "-4.00", "debit", "2025-01-02", "completed"),
        (3, 1, 1, "-7.00", "debit", "2025-01-01", "completed"),
        (4, 1, 1, "-1.00", "debit", "2025-01-01", "pending"),
        (5, 2, 1, "2.00", "credit", "01/01/2025", "completed"),
        (6, 2, 1, None, "debit", "2025-01-01", "completed"),
    ],
    "later_ledger_accounts": [
        (1, "ann", "savings", "2020-01-01"),
        (2, "Bo", "joint", "2020-01-01"),
    ],
    "later_ledger_merchants": [(1, "Shop", "food")],
    "later_ledger_transactions": [
        (1, 2, 1, "10.00", "credit", "2025-01-02", "completed"),
        (2, 1, 1, "-4.00", "debit", "2025-01-02", "completed"),
        (2, 1, 1, "-4.01", "debit", "2025-01-02", "completed"),
        (4, 1, 1, "-1.00", "debit", "2025-01-01", "completed"),
        (5, 2, 1, "2.00", "credit", "01/01/2025", "completed"),
        (6, 2, 1, "-0.50", "debit", "2025-01-01", "completed"),
    ],
    "clinic_appointments": [
        *[(1, 1, 1, "2025-03-31 02:30", "completed", "remote")] * 2,
        (2, 1, 1, "soon", "no_show", "remote"),
        (3, 1, 1, "2025-04-01 09:00", "Scheduled", "remote"),
    ],
    "clinic_appointment_events": [
        *[(1, 1, "created", "2025-03-30 02:30", None)] * 2,
        (2, 1, "cancelled", "2025-03-31 02:40", "patient"),
        (None, 1, "checked_in", "2025-03-31 02:40", "kiosk"),
        (3, 2, "no_show", "2025-03-01 10:00", None),
        (4, 2, "cancelled", "2025-03-01 10:00", "system"),
        (5, 2, "created", "2025-03-01", None),
        (6, 9, "created", "2025-03-01 10:00", None),
    ],
}

parse_timestamp = datetime.fromisoformat
parse_date = date.fromisoformat


def period_rows(unit, *rows):
    """Build the expected rows for one time unit, plus a null-period row for the order with an invalid date."""
    return [
        (unit, None, 1, 1),
        *(
            (unit, parse_date(start), orders, Decimal(revenue))
            for start, orders, revenue in rows
        ),
    ]


def metric_rows(table, **metrics):
    return [(table, metric, Decimal(value)) for metric, value in metrics.items()]


EXPECTED = {
    retail.wide_order_lines: [
        (1, 1, "2025-02-01", "paid", 1, "Ann", 1, "Pen", "Leaf", 3, 2.5, 2, 7.5),
        (2, 2, "2024-12-30", "cancelled", 1, "Ann", 2, "Ink", "Loop", 1, 2.5, 5, 2.5),
        (3, 3, "2025-02-03", "paid", 2, None, 3, "Cap", "Stray", 4, 1, 1, 4),
        (4, 3, "2025-02-03", "paid", 2, None, 1, "Pen", "Leaf", None, 2, 2, None),
    ],
    retail.order_shares: [
        (1, 1, 7.5, 10, 0.75),
        (2, 1, 2.5, 10, 0.25),
        (3, 2, 4, 4, 1.0),
        (5, 9, Decimal("0.01"), Decimal("0.01"), 1.0),
    ],
    retail.above_average_customers: [(1, 10, Decimal("4.67"))],
    retail.rejected_retail_rows: [
        ("retail_categories", 5, "orphan", 0),
        ("retail_customers", 2, "missing_value", 0),
        ("retail_products", 3, "parent_rejected", 1),
        ("retail_orders", 3, "parent_rejected", 1),
        ("retail_orders", 4, "missing_value", 0),
        ("retail_orders", 5, "orphan", 0),
        ("retail_order_items", 3, "parent_rejected", 2),
        ("retail_order_items", 4, "missing_value", 0),
        ("retail_order_items", 5, "parent_rejected", 1),
        ("retail_order_items", 6, "parent_rejected", 1),
        ("retail_order_items", 7, "orphan", 0),
    ],
    retail.revenue_by_period: [
        *period_rows(
            "day",
            ("2024-12-30", 1, "2.50"),
            ("2025-02-01", 1, "7.50"),
            ("2025-02-03", 2, "4.01"),
        ),
        *period_rows(
            "week",
            ("2024-12-30", 1, "2.50"),
            ("2025-01-27", 1, "7.50"),
            ("2025-02-03", 2, "4.01"),
        ),
        *period_rows("month", ("2024-12-01", 1, "2.50"), ("2025-02-01", 3, "11.51")),
        *period_rows("quarter", ("2024-10-01", 1, "2.50"), ("2025-01-01", 3, "11.51")),
        *period_rows("year", ("2024-01-01", 1, "2.50"), ("2025-01-01", 3, "11.51")),
    ],
    retail.signup_cohort_revenue: [
        (parse_date("2025-01-01"), -1, 3, 1, 1, 2.5),
        (parse_date("2025-01-01"), 1, 3, 2, 2, 11.5),
    ],
    retail.category_rollup_revenue: [
        (1, 2, None, 108.5),
        (2, 1, 108.5, 108.5),
        (3, 2, Decimal("2.51"), Decimal("2.51")),
        (4, 2, None, Decimal("2.51")),
        (5, 1, 4, 4),
    ],
    quality.delivery_report: [
        *metric_rows("retail_categories", rows=5, repeats=0, null_parent_category_id=1),
        *metric_rows("retail_customers", rows=4, repeats=0, null_email=2),
        *metric_rows("retail_products", rows=3, repeats=0),
        *metric_rows("retail_orders", rows=5, repeats=1),
        *metric_rows("retail_order_items", rows=7, repeats=1, revenue="115.01"),
        *metric_rows("ledger_accounts", rows=2, repeats=0),
        *metric_rows("ledger_merchants", rows=1, repeats=0),
        *metric_rows(
            "ledger_transactions",
            rows=6,
            repeats=1,
            null_merchant_id=1,
            credits=12,
            debits=-11,
            net=1,
        ),
        *metric_rows(
            "clinic_patients",
            rows=0,
            repeats=0,
            null_birth_year=0,
            null_city=0,
            null_risk_level=0,
        ),
        *metric_rows("clinic_practitioners", rows=0, repeats=0),
        *metric_rows("clinic_appointments", rows=3, repeats=1),
        *metric_rows("clinic_appointment_events", rows=7, repeats=1, null_actor=4),
    ],
    ledger.account_running_balance: [
        (3, 1, parse_date("2025-01-01"), -7, -7),
        (1, 1, parse_date("2025-01-02"), 10, 3),
        (2, 1, parse_date("2025-01-02"), -4, -1),
    ],
    ledger.balance_rollforward: [(1, -1, 0, -11, -11, -1), (2, 2, -0.5, 0, 10, 11.5)],
    plans.delivery_changes: [
        ("ledger_accounts", 1, "changed", "customer_name,account_type", False),
        ("ledger_transactions", 1, "changed", "account_id,merchant_id", False),
        ("ledger_transactions", 2, "removed", None, True),
        ("ledger_transactions", 3, "removed", None, False),
        ("ledger_transactions", 4, "changed", "status", False),
        ("ledger_transactions", 6, "added", None, False),
    ],
    clinic.event_notice: [
        (1, 1, "created", 1440, parse_timestamp("2025-03-30 02:30"), True),
        (2, 1, "cancelled", -10, parse_timestamp("2025-03-30 02:30"), False),
        (None, 1, "checked_in", -10, parse_timestamp("2025-03-30 02:30"), False),
        *(
            (event_id, 2, event_type, None, None, None)
            for event_id, event_type in (
                (3, "no_show"),
                (4, "cancelled"),
                (5, "created"),
            )
        ),
    ],
    clinic.appointment_lifecycle: [
        (
            1,
            "completed",
            3,
            parse_timestamp("2025-03-30 02:30"),
            None,
            parse_timestamp("2025-03-31 02:40"),
            parse_timestamp("2025-03-31 02:40"),
            None,
            1440,
        ),
        (
            2,
            "no_show",
            3,
            None,
            None,
            None,
            parse_timestamp("2025-03-01 10:00"),
            parse_timestamp("2025-03-01 10:00"),
            None,
        ),
        (3, "Scheduled", 0, None, None, None, None, None, None),
    ],
    clinic.status_event_mismatches: [
        (2, "no_show", "cancelled", parse_timestamp("2025-03-01 10:00")),
        (3, "Scheduled", "scheduled", None),
    ],
    clinic.insert_new_events: [
        (7, 1, "checked_in", "2025-03-31 02:40", "kiosk", "inserted", 7, 8)
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = write_extracts(tmp_path_factory.mktemp("worked"), **DELIVERY)
    with JobPool(spark, 6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, root).collect(), job)
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job])


def test_order_shares_sum_to_one_per_customer(spark, awkward):
    share_totals = (
        retail.order_shares(spark, awkward)
        .groupBy("customer_id")
        .sum("share")
        .dropna()
        .collect()
    )
    assert len(share_totals) > 3 and [
        total for _, total in share_totals
    ] == pytest.approx([1] * len(share_totals))


def test_totals_match_across_time_units(spark, awkward):
    totals = (
        retail.revenue_by_period(spark, awkward)
        .groupBy("unit")
        .sum("order_count", "revenue")
        .collect()
    )
    assert list(Counter(row[1:] for row in totals).values()) == [5]


def test_final_balance_equals_sum_of_amounts_per_account(spark, awkward):
    rows_by_account = defaultdict(list)
    for row in (
        ledger.account_running_balance(spark, awkward)
        .sort("transaction_date", "transaction_id")
        .collect()
    ):
        rows_by_account[row.account_id].append(row)
    assert rows_by_account and all(
        rows[-1].balance == sum(row.amount for row in rows)
        for rows in rows_by_account.values()
    )


def test_accepted_rows_satisfy_referential_integrity(spark, awkward):
    rejected_keys = {
        row[:2] for row in retail.rejected_retail_rows(spark, awkward).collect()
    }
    full_names = {table.name: RETAIL.full_name(table) for table in RETAIL.tables}
    accepted_rows = {
        name: [
            row
            for row in EDGE_CASE_ROWS[full_name]
            if (full_name, row[0]) not in rejected_keys
        ]
        for name, full_name in full_names.items()
    }
    for table in RETAIL.tables:
        for field in table.foreign_keys:
            referenced_keys = {
                row[table.fields.index(field)] for row in accepted_rows[table.name]
            }
            assert referenced_keys and referenced_keys - {None} <= {
                row[0] for row in accepted_rows[field.parent]
            }


def test_identical_deliveries_have_no_changes(spark, tmp_path):
    root = write_extracts(tmp_path, **EDGE_CASE_ROWS)
    assert plans.delivery_changes(spark, root, offered=root).collect() == []


def test_key_conflicts_are_reported_regardless_of_source_guarantees(spark, tmp_path):
    orders = [
        (1, 1, "2025-01-01", "paid", None),
        *[(1, 1, "2025-01-01", None, "paid")] * 2,
    ]
    root = write_extracts(tmp_path, retail_orders=orders)
    assert quality.check_primary_keys(spark, root).collect() == [
        ("retail_orders", 1, 3, 2)
    ]
    expected_conflicts = [
        ("retail_orders", 1, column, 2) for column in ("status", "channel")
    ]
    assert_same_rows(quality.key_conflicts(spark, root), expected_conflicts)


def test_only_provided_control_totals_are_checked(spark, tmp_path):
    root = write_extracts(
        tmp_path,
        **SAMPLE_ROWS | {"ledger_transactions": DELIVERY["ledger_transactions"]}
    )
    assert ledger.check_ledger_totals(spark, root, net=1, enforce=True).collect() == [
        ("net", 1, 1, True)
    ]
    assert retail.check_retail_totals(spark, root, joined_rows=15).collect() == [
        ("joined_rows", 15, 15, True)
    ]
