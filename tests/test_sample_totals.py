"""Check job results on the sample extracts against hand-calculated values."""

from decimal import Decimal

import pytest

from grainwise import IntegrityError, clinic, ledger, quality, retail


def collect_metrics(df, key=0, value=1):
    return {
        row[key]: None if row[value] is None else str(row[value])
        for row in df.collect()
    }


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_revenue_includes_all_statuses_at_billed_price(spark, sample):
    assert retail.total_revenue(spark, sample).first() == (15, Decimal("6326.40"))
    assert collect_metrics(retail.customer_revenue(spark, sample)) == {
        1: "2752.30",
        2: "318.70",
        3: "79.90",
        4: "2597.80",
        5: "39.90",
        6: "537.80",
    }
    assert (
        collect_metrics(retail.order_totals(spark, sample), value="order_total")[1]
        == "1528.70"
    )


def test_catalogue_prices_would_overstate_revenue(spark, sample):
    revenue_gaps = collect_metrics(
        retail.price_variance(spark, sample).filter("revenue_gap != 0"),
        value="revenue_gap",
    )
    assert revenue_gaps == {7: "-10.00", 8: "-100.00", 12: "-15.00", 15: "-20.00"}


def test_reports_customers_and_products_without_orders(spark, sample):
    assert ids(retail.customers_without_orders(spark, sample)) == [7]
    assert ids(retail.products_never_ordered(spark, sample)) == [8]
    assert (
        collect_metrics(
            retail.revenue_of_every_customer(spark, sample), value="revenue"
        )[7]
        is None
    )
    assert (
        collect_metrics(
            retail.revenue_of_every_customer(spark, sample, fill=0), value="revenue"
        )[7]
        == "0.00"
    )


def test_join_fanout_inflates_row_counts(spark, sample):
    measures = ("parent_rows", "joined_rows", "distinct_parents")
    assert collect_metrics(retail.order_fanout(spark, sample)) == dict(
        zip(measures, ("8", "15", "8"), strict=True)
    )
    assert collect_metrics(clinic.appointment_fanout(spark, sample)) == dict(
        zip(measures, ("7", "14", "7"), strict=True)
    )


def test_signed_amount_metrics(spark, sample):
    metrics = collect_metrics(ledger.signed_amounts(spark, sample))
    assert metrics == {
        "net": "3651.10",
        "credits": "4600.00",
        "debits": "-948.90",
        "volume": "5548.90",
    }
    assert ledger.net_by_status_scope(spark, sample).first().overall_net == Decimal(
        "3440.90"
    )
    assert collect_metrics(
        ledger.net_by_status_scope(spark, sample, ["account_id"])
    ) == {1: "1906.10", 2: "1745.00", 3: "0.00"}
    assert ledger.transfer_leg_pairs(spark, sample).collect() == [
        ("2025-06-02", 300, 8, 9)
    ]


def test_city_case_sensitivity_and_null_ordering(spark, sample):
    assert ids(clinic.patients_by_city(spark, sample, "lille")) == []
    assert ids(clinic.patients_by_city_any_case(spark, sample, "lille")) == [1, 3]
    ranked_rows = clinic.patient_places_by_city(spark, sample).collect()
    assert [
        row.patient_id
        for row in sorted(ranked_rows, key=lambda row: row.asc_nulls_last)
    ] == [1, 3, 2, 6, 4, 5]
    assert [
        row.patient_id
        for row in sorted(ranked_rows, key=lambda row: row.asc_nulls_first)
    ] == [5, 1, 3, 2, 6, 4]


@pytest.mark.parametrize(
    ("check", "complaint"),
    [
        (quality.check_primary_keys, "primary keys"),
        (quality.check_required_columns, "required columns"),
        (quality.check_foreign_keys, "missing parents"),
        (quality.check_types, "do not fit"),
        (
            quality.check_row_counts,
            "clinic_patients is 24, expected 6.*retail_products is 10, expected 8",
        ),
        (retail.check_natural_key, "do not identify"),
        (
            retail.check_retail_totals,
            "customers_without_orders is .*joined_rows is .*revenue is",
        ),
        (ledger.check_ledger_totals, "credits is .*debits is .*net is"),
    ],
)
def test_quality_checks_pass_on_sample_and_fail_on_dirty_data(
    spark, sample, awkward, check, complaint
):
    check(spark, sample, enforce=True)
    with pytest.raises(IntegrityError, match=complaint):
        check(spark, awkward, enforce=True)


def test_control_total_must_match_to_the_cent(spark, sample):
    with pytest.raises(
        IntegrityError, match="totals: net is 3651.10, expected 3651.11$"
    ):
        ledger.check_ledger_totals(spark, sample, net="3651.11", enforce=True)
    with pytest.raises(ValueError, match="cannot equal"):
        ledger.check_ledger_totals(spark, sample, net="3651.101")


def test_null_control_total_fails_check(spark, empty):
    with pytest.raises(IntegrityError, match="net is None"):
        ledger.check_ledger_totals(spark, empty, 0, 0, 0, enforce=True)
