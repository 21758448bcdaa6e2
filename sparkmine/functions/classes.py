"""Column expressions for class labels and class probabilities."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    exp,
    expr,
    get,
    lit,
    nullif,
    size,
    transform,
    when,
    zip_with,
)

from sparkmine.functions.numbers import as_column


def class_column_names(target: str, num_classes: int) -> list[str]:
    """Return the names of a target's per-class columns, e.g. ``age_0``, ``age_1``."""
    return [f"{target}_{index}" for index in range(num_classes)]


def one_hot(label: str, num_classes: int) -> list[Column]:
    """One-hot encode a label as a 0/1 column per class. Nulls and labels outside ``0..num_classes-1`` give zeros."""
    names = class_column_names(label, num_classes)
    return [
        expr(f"cast(`{label}` <=> {index} AS smallint) AS `{name}`")
        for index, name in enumerate(names)
    ]


def encode_joint_label(
    major: Column | str, minor: Column | str, minor_classes: int
) -> Column:
    """Encode two 0-based labels as a single class index, or null if either is null or negative."""
    major, minor = as_column(major), as_column(minor)
    return when((major >= 0) & (minor >= 0), major * minor_classes + minor)


def softmax(scores: Column | str) -> Column:
    """Convert an array of scores to probabilities, subtracting the maximum to avoid overflow."""
    exp_scores = zip_with(
        scores,
        array_repeat(array_max(scores), size(scores)),
        lambda s, s_max: exp(s - s_max),
    )

    def normalise(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            operator.add,
            lambda total: transform(values, lambda x: x / total),
        )

    # The one-element array binds the exponentials to a lambda variable, so they are computed only once.
    return transform(array(exp_scores), normalise)[0]


def marginal_probabilities(
    joint: Column | str, major_classes: int, minor_classes: int
) -> tuple[Column, Column]:
    """Compute each label's marginal probabilities from those of the ``encode_joint_label`` classes."""
    joint = as_column(joint)
    grid = [
        [joint[major * minor_classes + minor] for minor in range(minor_classes)]
        for major in range(major_classes)
    ]
    return (
        array(*(reduce(operator.add, row) for row in grid)),
        array(*(reduce(operator.add, column) for column in zip(*grid))),
    )


def predict_class(
    scores: Column | str, *, first_class: int = 0, tolerance: float = 0.0
) -> Column:
    """Return the highest-scoring class. Ties within ``tolerance`` go to the lowest class index.

    Null scores are ignored, and the result is null if there are no non-null scores.
    """
    max_score = array_max(scores)
    if tolerance:
        position = array_position(
            transform(scores, lambda score: score >= max_score - tolerance), True
        )
    else:
        position = array_position(scores, max_score)
    return (nullif(position, lit(0)) + (first_class - 1)).cast("int")


def class_name(label: Column | str, names: Sequence[str]) -> Column:
    """Look up the name of a 0-based class, or null if the index is out of range."""
    return get(lit(list(names)), as_column(label))
