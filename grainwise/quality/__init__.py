"""Data quality checks and profiles for every table of a delivery, driven by the dataset declarations."""

from grainwise.quality.checks import (
    check_foreign_keys,
    check_primary_keys,
    check_required_columns,
    check_row_counts,
    check_types,
    key_conflicts,
)
from grainwise.quality.profiles import (
    code_values,
    delivery_report,
    highest_keys,
    missing_details,
    optional_column_fill,
    read_table,
    table_sizes,
)
from grainwise.quality.relations import (
    distinct_parent_counts,
    fanout_estimates,
    hot_join_keys,
    relation_profiles,
)

__all__ = [
    "check_foreign_keys",
    "check_primary_keys",
    "check_required_columns",
    "check_row_counts",
    "check_types",
    "code_values",
    "delivery_report",
    "distinct_parent_counts",
    "fanout_estimates",
    "highest_keys",
    "hot_join_keys",
    "key_conflicts",
    "missing_details",
    "optional_column_fill",
    "read_table",
    "relation_profiles",
    "table_sizes",
]
