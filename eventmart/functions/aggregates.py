"""Aggregate measures, each a Column usable under any grouping.

They are plain Spark aggregate functions, so every one of them is computed
partially on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.columns import _col


def event_count(where: Column | None = None) -> Column:
    """All rows of the group, or the rows meeting ``where``."""
    return F.count(F.lit(1)) if where is None else F.count_if(where)


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(_col(c))


def distinct_count_where(c: Column | str, cond: Column) -> Column:
    """Exact number of distinct non-NULL values among rows meeting ``cond``."""
    return F.count_distinct(F.when(cond, _col(c)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that reads NULL as 0, so a non-empty group never sums to NULL."""
    return F.sum(F.coalesce(_col(c), F.lit(0)))


def mean(c: Column | str, nulls_as_zero: bool) -> Column:
    """Mean of a column: NULL read as 0 (engagement), or NULL rows skipped (session number)."""
    v = _col(c)
    return F.avg(F.coalesce(v, F.lit(0)) if nulls_as_zero else v)


def date_bounds(c: Column | str = "event_date") -> tuple[Column, Column]:
    """First and last date of a group."""
    return F.min(_col(c)), F.max(_col(c))


def greatest_value(c: Column | str, where: Column | None = None) -> Column:
    """Greatest non-NULL value (binary order for strings), optionally among rows meeting ``where``."""
    v = _col(c)
    return F.max(v if where is None else F.when(where, v))


def any_flag(cond: Column) -> Column:
    """1 if any row of the group meets ``cond``, else 0."""
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def transactions(transaction_id: Column | str = "transaction_id",
                 revenue: Column | str = "purchase_revenue_usd") -> Column:
    """Distinct non-NULL transaction ids among rows with positive revenue."""
    return distinct_count_where(transaction_id, _col(revenue) > 0)


# Revenue is summed as a decimal wide enough for exact cents-and-below totals:
# the result does not depend on row order or partitioning, and a refund that
# cancels a purchase nets to exactly zero.
REVENUE_DECIMAL = "decimal(24,10)"


def exact_revenue_sum(c: Column | str = "purchase_revenue_usd") -> Column:
    """Exact decimal sum of a double revenue column, NULL read as 0."""
    return F.sum(F.coalesce(_col(c).cast(REVENUE_DECIMAL), F.lit(0).cast(REVENUE_DECIMAL)))
