"""Strict casts that return null for malformed or out-of-range values."""

from __future__ import annotations

from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *\z"


def exact_cast_sql(column: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL expression that casts `column` to `target_type`, yielding null if the value does not fit.

    Strings must be plain ASCII numbers, optionally surrounded by spaces. Integer casts never truncate a
    fraction, and overflow never wraps around. Decimal casts round excess digits half away from zero.
    """
    quoted_col = f"`{column}`"
    if source_type == target_type:
        return quoted_col
    cast_expr = f"try_cast({quoted_col} AS {target_type.simpleString()})"
    if isinstance(source_type, StringType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(target_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        return f"IF({quoted_col} RLIKE r'{pattern}', {cast_expr}, NULL)"
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return f"IF({cast_expr} = {quoted_col}, {cast_expr}, NULL)"
    return cast_expr
