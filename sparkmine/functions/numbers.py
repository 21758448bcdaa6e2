"""Parsing and validation of numeric columns."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, rint, size, when

MISSING = -1
TIE_TOLERANCE = 1e-9

UNSIGNED_DECIMAL_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_PATTERN = rf"[+-]?{UNSIGNED_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def all_finite(*values: Column | str) -> Column:
    """Return true if no value is null, NaN or infinite. The result is never null."""
    return coalesce(
        reduce(operator.and_, (F.abs(value) < math.inf for value in values)), lit(False)
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def is_finite_vector(vector: Column | str, length: int) -> Column:
    """Return true for an array of exactly ``length`` finite values."""
    return coalesce(
        (size(vector) == length) & forall(vector, lambda value: all_finite(value)),
        lit(False),
    )


def parse_digits(text: Column | str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Any other text gives null."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def round_to(value: Column | str, decimals: int) -> Column:
    """Round in floating point, which is far cheaper than ``round`` and never gives -0.0."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0
