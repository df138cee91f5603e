"""Number parsing and small numeric helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept strings such as "4d", "NaN" and "0x1p3".
_DECIMAL_NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def parse_decimal(expr: str) -> Column:
    """Parse a decimal string as a finite double; return null if it is invalid."""
    double_sql = f"try_cast({expr} AS double)"
    return F.expr(
        f"CASE WHEN {expr} RLIKE r'{_DECIMAL_NUMBER}' AND abs({double_sql}) < double('inf') THEN {double_sql} END"
    )


def parse_truncated_integer(expr: str) -> Column:
    """Parse a decimal string and truncate toward zero; return null if it is invalid or overflows 32 bits."""
    return parse_decimal(expr).try_cast("int")


def try_cast_text(expr: str, data_type: str) -> Column:
    """Cast a string to the Spark type ``data_type``; empty and unparseable strings become null."""
    if data_type == "string":
        return F.expr(f"CASE WHEN {expr} != '' THEN {expr} END")
    return (
        parse_decimal(expr)
        if data_type == "double"
        else F.expr(f"try_cast({expr} AS {data_type})")
    )


def deterministic_sum(expr: str) -> Column:
    """Sum floating-point values without the row-order-dependent rounding of a plain sum.

    The high-order and low-order parts are summed separately, leaving enough precision for both sums to be
    exact over millions of values of similar magnitude.
    """
    high_part_sql = f"double(float({expr}))"
    return F.expr(
        f"nanvl(sum({high_part_sql}) + sum({expr} - {high_part_sql}), sum({expr}))"
    )


def positive_sum(expr: str) -> Column:
    """Sum the positive values; return null if there are none."""
    return deterministic_sum(f"CASE WHEN {expr} > 0 THEN {expr} END")


def length_class(length_m: str) -> Column:
    """Bin a length in metres into its 1 cm class, after rounding half up to whole millimetres."""
    # The 1e-9 epsilon makes a length such as 0.5095, which floating point stores slightly too low, still round up.
    return F.expr(f"cast(floor({length_m} * 1000 + 0.500000001) DIV 10 AS int)")


def key_hash(key_cols: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in key_cols)})"
    )
