"""Display formats used by the reports: grouped money, locations, percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_money(col: Column | str) -> Column:
    """Rounded to a whole number, halves away from zero, with comma groups.

    1234.50 gives '1,235' and -1000 gives '-1,000'; null stays null.
    """
    return F.format_number(F.round(_c(col), 0), 0)


def money_text(col: Column | str) -> Column:
    """Two decimals with comma groups from the exact binary double; null prints nan.

    2.675 prints 2.67 (its binary value is below the tie). Exact for
    magnitudes below 1e14; beyond 17 significant digits the JVM formatter
    rounds from a shortened value.
    """
    return F.coalesce(F.format_number(_c(col).cast("double"), 2), F.lit("nan"))


def location(city: Column | str, state: Column | str) -> Column:
    """'city, state'; null when either part is null."""
    return F.concat(_c(city), F.lit(", "), _c(state))


def bed_bath(bedrooms: Column | str, bathrooms: Column | str) -> Column:
    """Like '3bed/2bath'; null when either count is null."""
    return F.concat(_c(bedrooms).cast("string"), F.lit("bed/"),
                    _c(bathrooms).cast("string"), F.lit("bath"))


def exact_share(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole as an exact decimal; null when whole is 0."""
    return F.try_divide(_c(part).cast("decimal(20,0)") * F.lit(100),
                        _c(whole).cast("decimal(20,0)"))


def percent_text(share: Column, places: int = 1) -> Column:
    """A share rounded half away from zero, followed by '%', like '99.7%'."""
    return F.concat(F.round(share, places).cast("string"), F.lit("%"))


def first_chars(col: Column | str, n: int) -> Column:
    """The first ``n`` characters; null stays null."""
    return F.substring(_c(col), 1, n)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(day: Column | str) -> Column:
    """Epoch microseconds of a date's UTC midnight."""
    return F.unix_date(_c(day)).cast("long") * F.lit(86_400_000_000)
