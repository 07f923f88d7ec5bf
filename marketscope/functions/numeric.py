"""Arithmetic and aggregate expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any lower-bound filter."""
    return F.nanvl(value, F.lit(None))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null. Useful for scores, where zero means unrated."""
    value = as_column(value)
    return F.when(value > 0, value)


def log_count(value: ColumnOrName) -> Column:
    """Return ``log10(value + 1)``, which is defined for zero counts and null for negative ones."""
    return F.log10(as_column(value) + 1.0)


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to a range. Unlike plain ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage (0..100) of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100.0


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def softsign_scale(value: ColumnOrName, middle: float, spread: float) -> Column:
    """Scale a value to (0, 1) with a strictly increasing softsign: 0.5 at ``middle`` and 0.75 at ``middle + spread``.

    Unlike min-max scaling, this needs no pass over the other rows, and an outlier cannot compress their range.
    """
    centered = as_column(value) - middle
    return 0.5 + 0.5 * centered / (F.abs(centered) + spread)


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or zero if there are no non-null values."""
    return null_to_zero(F.sum(value))


def yes_percent(flag: ColumnOrName) -> Column:
    """Aggregate function: return the percentage of a flag's non-null values that are true."""
    return F.avg(as_column(flag).cast("int")) * 100.0


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return Pearson's r over rows where both are non-null, or null if either is constant there."""
    x, y = as_column(x), as_column(y)
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return F.when(
        both_vary,
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))),
    )


def summary_window(*partition_cols: str) -> WindowSpec:
    """Return a window for summary tables of bounded size, such as one row per genre, market, year or bucket."""
    return Window.partitionBy(*partition_cols)


def _scale_to_unit_range(value: Column, low: Column, high: Column) -> Column:
    return F.when(
        value.isNotNull(), null_to_zero(F.try_divide(value - low, high - low))
    )


def min_max_scale(value: ColumnOrName, *partition_cols: str) -> Column:
    """Min-max scale a summary table column to [0, 1]. A constant column scales to 0."""
    value = as_column(value)
    return _scale_to_unit_range(
        value,
        F.min(value).over(summary_window(*partition_cols)),
        F.max(value).over(summary_window(*partition_cols)),
    )


def min_max_scale_table(materialized_df: DataFrame, value: Column) -> Column:
    """Like ``min_max_scale``, for a materialized table too large for one window. Collects the min and max eagerly."""
    return _scale_to_unit_range(
        value,
        *(
            F.lit(bound).cast("double")
            for bound in materialized_df.agg(F.min(value), F.max(value)).first()
        )
    )


def share_of_max(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return a summary table column as a fraction of its maximum."""
    return F.try_divide(value, F.max(value).over(summary_window(*partition_cols)))


def share_of_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return a summary table column as a fraction of its sum."""
    return F.try_divide(value, F.sum(value).over(summary_window(*partition_cols)))
