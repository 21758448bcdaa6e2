"""Feature preprocessing: imputation, label encoding, scaling and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, size

from sparkmine.functions.arrays import assemble
from sparkmine.functions.numbers import MISSING, parse_digits
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ordering import RunningAggregate, with_running_aggregates


def clean_sentinels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ID columns as integers, using -1 for nulls and for strings that are not all digits."""
    dtypes = dict(df.dtypes)
    parsed_df = df.withColumns(
        {name: parse_digits(name) for name in columns if dtypes[name] == "string"}
    )
    return parsed_df.fillna(MISSING, list(columns))


def impute_by_role(
    df: DataFrame, *, categorical: Sequence[str] = (), dense: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with -1 in categorical columns, and nulls and non-finite values with 0.0 in dense columns."""
    dtypes = dict(df.dtypes)
    fill_exprs = {
        name: f"coalesce(`{name}`, cast({MISSING} AS {dtypes[name]}))"
        for name in categorical
    }
    fill_exprs |= {
        name: f"if(abs(double(`{name}`)) < double('inf'), `{name}`, 0D)"
        for name in dense
    }
    return df.withColumns({name: expr(sql) for name, sql in fill_exprs.items()})


def label_encode(
    df: DataFrame,
    column: str,
    code_col: str,
    cardinality_col: str,
    keys: Sequence[str] = (),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add each value's 0-based rank among its group's distinct values, and the number of distinct values.

    The encoding is fitted on ``fit_on`` (``df`` by default); unseen values get null in both columns.
    """
    categories = (df if fit_on is None else fit_on).select(*keys, column).distinct()
    aggregates = {
        code_col: RunningAggregate("sum", lit(1)),
        cardinality_col: RunningAggregate("sum", lit(1), "all"),
    }
    ranked_df = with_running_aggregates(categories, keys, [column], aggregates)
    codes = ranked_df.withColumns(
        {
            code_col: (col(code_col) - 1).cast("int"),
            cardinality_col: col(cardinality_col).cast("int"),
        }
    )
    return lookup_join(df, codes, [*keys, column])


def scaling_stats(columns: Sequence[str]) -> Column:
    """Aggregate each column's mean and population standard deviation (1 if constant) into one interleaved array."""
    moments = []
    for name in columns:
        is_constant = f"min(`{name}`) = max(`{name}`)"
        moments += [
            f"if({is_constant}, min(`{name}`), avg(`{name}`))",
            f"if({is_constant}, 1D, stddev_pop(`{name}`))",
        ]
    return expr(f"array({', '.join(moments)})")


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    fit_on: Column | None = None,
) -> DataFrame:
    """Replace each column with its z-score, ``(value - mean) / stddev_pop``, within its group.

    Both statistics are computed from the rows matching ``fit_on`` (all rows by default). A column that is
    constant over those rows is only centered, and a group with no matching rows becomes null.
    """
    fit_df = df if fit_on is None else df.filter(fit_on)
    stats_df = fit_df.groupBy(*keys).agg(scaling_stats(columns).alias("_moments"))
    if keys:
        joined_df = lookup_join(df, stats_df, keys)
    else:
        literals = ", ".join(
            "double(NULL)" if value is None else f"double('{value}')"
            for value in stats_df.first()[0]
        )
        joined_df = df.withColumn("_moments", expr(f"array({literals})"))
    scaled_cols = {
        name: expr(
            f"try_divide(`{name}` - _moments[{2 * index}], _moments[{2 * index + 1}])"
        )
        for index, name in enumerate(columns)
    }
    return joined_df.withColumns(scaled_cols).select(*df.columns)


def standardize_vectors(
    df: DataFrame, column: str, target_std: float = 1.0
) -> DataFrame:
    """Scale each dimension of equal-length arrays to mean 0 and sample std ``target_std``; constant ones become 0."""
    if df.filter(size(column) > 0).isEmpty():
        return df
    (moments,) = df.select(
        Summarizer.metrics("mean", "std").summary(array_to_vector(col(column)))
    ).first()
    factors = [target_std / std if std else 0.0 for std in moments.std]
    means, factors = (
        f"array({'D, '.join(map(str, values))}D)" for values in (moments.mean, factors)
    )
    return df.withColumn(
        column,
        expr(f"transform(`{column}`, (x, i) -> (x - {means}[i]) * {factors}[i])"),
    )


def assemble_features(
    df: DataFrame, keep_cols: Sequence[str], value_type: str = "double"
) -> DataFrame:
    """Select ``keep_cols`` and assemble all other columns, in order, into a ``features`` vector."""
    return df.select(
        *keep_cols,
        assemble([c for c in df.columns if c not in keep_cols], value_type).alias(
            "features"
        ),
    )


def stack_fields(
    df: DataFrame, keep_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot the integer ``fields`` into ``(field, value)`` rows, retaining ``keep_cols``.

    Unlike ``unpivot``, this preserves the partitioning of ``df``, which avoids a later shuffle.
    """
    stack_args = ", ".join(f"'{field}', bigint(`{field}`)" for field in fields)
    return df.select(
        *keep_cols, expr(f"stack({len(fields)}, {stack_args}) AS (field, value)")
    )
