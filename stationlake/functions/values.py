"""Value conversion and exact averaging.

Averages are computed from integer tenths: each converted value is scaled
back to whole tenths and summed as a 64-bit integer, then divided once. The
sum is then independent of the order rows arrive in, so results do not
drift between runs or cluster sizes, and an average taken from the
pre-aggregated summary equals the one taken from the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake import domain


def parse_obs_date(c: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text into a date; NULL stays NULL.

    Text that is not eight characters, has non-digits, or names an
    impossible day (20230229) raises under ANSI mode, so a bad date fails
    the whole load. Building the date from its three integer fields is
    about twice as fast as a pattern-based parse.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.make_date(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"),
        F.substring(c, 7, 2).cast("int"),
    )
    bad = F.raise_error(F.concat(F.lit("date is not yyyyMMdd: "), c))
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        F.length(c) == 8, parsed).otherwise(bad.cast("date"))


def year_of_date_text(c: Column | str) -> Column:
    """Year as an int from the first four characters of ``yyyyMMdd`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, 4).try_cast("int")


def converted_value(
    element: Column, data_value: Column,
    tenths_elements: Sequence[str] = domain.TENTHS_ELEMENTS,
) -> Column:
    """Raw value in natural units: tenths elements divided by 10, as double."""
    return (
        F.when(element.isin(list(tenths_elements)), data_value / F.lit(10.0))
        .otherwise(data_value.cast("double"))
    )


def tenths(value: Column) -> Column:
    """A converted value scaled to whole tenths, as a long.

    Converted values are whole tenths up to floating-point error, so the
    nearest integer is exact; ``rint`` finds it without the decimal
    arithmetic ``round`` uses.
    """
    return F.rint(value * F.lit(10.0)).cast("long")


def average_of_tenths(sum_tenths: Column, n_obs: Column) -> Column:
    """sum_tenths / (10 * n_obs) as a double; NULL when there are no rows."""
    return F.try_divide(sum_tenths.cast("double"), F.lit(10.0) * n_obs.cast("double"))
