"""Text tokenization, file path decoding and training log parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from sparkmine.functions.numbers import (
    DECIMAL_PATTERN,
    UNSIGNED_DECIMAL_PATTERN,
    as_column,
    finite_or_null,
)

_COUNTER_PATTERN = "([0-9]{1,9})"
_LOSS_PATTERN = rf" loss: ({DECIMAL_PATTERN})\s*\z"
_ACCURACY_COUNTS_PATTERN = f" correct: {_COUNTER_PATTERN} total: {_COUNTER_PATTERN} "
_EVALUATION_PATTERN = rf" epoch: {_COUNTER_PATTERN} target: (\S+) val_loss: ({UNSIGNED_DECIMAL_PATTERN}) acc: ({UNSIGNED_DECIMAL_PATTERN})\s*\z"
_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3})"


def tokenize(text: Column | str) -> Column:
    """Remove ASCII punctuation, lowercase, and split on ASCII whitespace. Null text gives an empty array."""
    cleaned = regexp_replace(coalesce(text, lit("")), r"\p{Punct}+", "")
    return regexp_extract_all(lower(cleaned), lit(r"\S+"), 0)


def decode_uri_path(uri: Column | str) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _extract_and_cast(
    line: Column | str, pattern: str, group: int, data_type: str
) -> Column:
    """Extract a capture group from the first match and cast it, or return null if nothing matches.

    Avoids ``regexp_extract``, which returns '' without a match: each failed cast of that costs a JVM exception.
    """
    return get(regexp_extract_all(line, lit(pattern), group), 0).try_cast(data_type)


def parse_batch_loss(line: Column | str) -> Column:
    """Parse the finite loss at the end of a batch log line. Any other line gives null."""
    return when(
        as_column(line).contains("batch"),
        finite_or_null(_extract_and_cast(line, _LOSS_PATTERN, 1, "double")),
    )


def parse_log_counter(line: Column | str, name: str) -> Column:
    """Parse N from the line's first `` name: N ``, such as its epoch or batch number."""
    return _extract_and_cast(line, f" {name}: {_COUNTER_PATTERN} ", 1, "int")


def parse_log_timestamp(line: Column | str) -> Column:
    """Parse the line's leading millisecond-precision timestamp as ``timestamp_ntz``."""
    return _extract_and_cast(line, _TIMESTAMP_PATTERN, 1, "timestamp_ntz")


def parse_accuracy_counts(line: Column | str) -> dict[str, Column]:
    """Parse the ``correct`` and ``total`` counts of a batch log line, or nulls if they are absent."""
    return {
        "correct": _extract_and_cast(line, _ACCURACY_COUNTS_PATTERN, 1, "bigint"),
        "total": _extract_and_cast(line, _ACCURACY_COUNTS_PATTERN, 2, "bigint"),
    }


def is_evaluation_line(line: Column | str) -> Column:
    """Check whether the line ends in `` epoch: E target: T val_loss: L acc: A``."""
    return as_column(line).contains(" val_loss: ") & as_column(line).rlike(
        _EVALUATION_PATTERN
    )


def parse_evaluation_fields(line: Column | str) -> dict[str, Column]:
    """Parse the ``epoch``, ``target``, ``val_loss`` and ``accuracy`` of an evaluation line."""
    field_types = {
        "epoch": "int",
        "target": "string",
        "val_loss": "double",
        "accuracy": "double",
    }
    return {
        name: _extract_and_cast(line, _EVALUATION_PATTERN, group, field_types[name])
        for group, name in enumerate(field_types, start=1)
    }
