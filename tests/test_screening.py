"""Compare load rejections with a row-by-row reference implementation on random dirty extracts."""

import random
import re
from collections import Counter

import pytest

from grainwise.datasets import DATASETS
from grainwise.plans import quarantine_summary
from tests.awkward import EDGE_CASE_ROWS
from tests.support import TABLES, write_extracts


def random_delivery(seed):
    """Made-up rows that keep no promise: any key may be null, copied or shared by different rows."""
    rng = random.Random(seed)

    def generate_value(field):
        if rng.random() < (0.02 if field.required else 0.3):
            return None
        if field.parent:
            return rng.randrange(41)
        if field.arrives_as:
            return rng.choice(["1984", "1984", "1985", "soon"])
        return 1 if field.type == "int" else rng.choice(["1", "2"])

    rows_by_table = {}
    for name, table in TABLES.items():
        keys = [*range(40), *rng.sample(range(40), 3), *[None] * rng.randrange(3)]
        rows = [(key, *map(generate_value, table.fields[1:])) for key in keys]
        rows_by_table[name] = rows + rng.sample(rows, 5)
    return rows_by_table


def fits_integer(text):
    return text is None or (
        re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
    )


def find_first_violation(table, row, rows, source_keys, rejected_keys):
    field_values = list(zip(table.fields, row, strict=True))
    foreign_keys = [
        (field, value)
        for field, value in field_values
        if field.parent and value is not None
    ]
    violations = [
        ("key_conflict", table.fields[0])
        for other in rows - {row}
        if row[0] is not None and other[0] == row[0]
    ]
    violations += [
        ("unfit_value", field)
        for field, value in field_values
        if field.arrives_as and not fits_integer(value)
    ]
    violations += [
        ("missing_value", field)
        for field, value in field_values
        if field.required and value is None
    ]
    violations += [
        ("orphan", field)
        for field, value in foreign_keys
        if value not in source_keys[field.parent]
    ]
    violations += [
        ("parent_rejected", field)
        for field, value in foreign_keys
        if value in rejected_keys[field.parent]
    ]
    return (violations[0][0], violations[0][1].name) if violations else None


def expected_summary(rows_by_table):
    counts = Counter()
    for dataset in DATASETS:
        source_keys, rejected_keys = {}, {}
        for table in dataset.tables:
            rows = set(rows_by_table[dataset.full_name(table)])
            source_keys[table.name], rejected_keys[table.name] = {
                row[0] for row in rows
            }, set()
            for _ in rows:
                violations = {
                    row: violation
                    for row in rows
                    if (
                        violation := find_first_violation(
                            table, row, rows, source_keys, rejected_keys
                        )
                    )
                }
                rejected_keys[table.name] = {row[0] for row in violations}
            counts.update(
                (dataset.full_name(table), *violation)
                for violation in violations.values()
            )
    return counts


@pytest.mark.parametrize(
    "delivery",
    [EDGE_CASE_ROWS, random_delivery(1), random_delivery(2)],
    ids=["awkward", "one", "two"],
)
def test_reject_reason_is_first_violated_rule(spark, tmp_path, delivery):
    summary_df = quarantine_summary(spark, write_extracts(tmp_path, **delivery))
    assert {row[:3]: row.row_count for row in summary_df.collect()} == expected_summary(
        delivery
    )
