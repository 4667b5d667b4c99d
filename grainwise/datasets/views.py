"""Reusable view builders for dataset definitions."""

from __future__ import annotations

from grainwise.functions.temporal import parse_sql
from grainwise.model import Table, View
from grainwise.operators.fanout import join_profile_sql


def build_typed_view(table: Table, strict: bool = False) -> View:
    """Build a view that parses a table's date and timestamp strings. The underlying table is unchanged.

    Invalid values become null in `<table>_typed` and raise an error in `<table>_typed_strict`.
    """
    column_exprs = [
        (
            f"{parse_sql(field.name, field.holds, strict)} AS `{field.name}`"
            if field.holds
            else f"`{field.name}`"
        )
        for field in table.fields
    ]
    select_list = ", ".join(column_exprs).replace("{", "{{").replace("}", "}}")
    return View(
        name=f"{table.name}_typed_strict" if strict else f"{table.name}_typed",
        comment=f"{table.name} with real dates and times. Invalid text {'is an error' if strict else 'reads as null'}.",
        sql=f"SELECT {select_list} FROM {{{table.name}}}",
    )


def build_fanout_view(parent: Table, child: Table) -> View:
    """Build a view that measures parent-child join fan-out: parent rows, joined rows and distinct matched parents."""
    foreign_key = next(
        field.name for field in child.foreign_keys if field.parent == parent.name
    )
    profile_sql = join_profile_sql(
        f"{{{parent.name}}}", parent.key, f"{{{child.name}}}", foreign_key
    )
    return View(
        name="fanout",
        comment=f"How a join to {child.name} inflates a count of {parent.name}.",
        sql=f"""
            SELECT stack(3,
                'parent_rows', parent_rows, 'Rows of {parent.name} before any join.',
                'joined_rows', joined_rows, 'Rows after the join: this now counts {child.name}.',
                'distinct_parents', distinct_parents, 'Distinct keys after the join: {parent.name} that have a match.'
            ) AS (measure, value, reading)
            FROM ({profile_sql})""",
    )
