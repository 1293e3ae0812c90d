"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audimart.schemas import HOURS

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_hours(text: Column | str) -> Column:
    """Hours as ``decimal(8,2)``, rounded half up; null when the text is not a number.

    One regular expression both validates and cuts: it matches exactly the
    unsigned decimal numbers ``[0-9]+(.[0-9]+)?`` and its group keeps at most
    three decimals. Only the third decimal decides rounding half up to two
    decimals, so cutting first avoids double rounding of inputs such as
    ``1.2349999``. The intermediate ``decimal(18,3)`` is held in a long (no
    big-decimal arithmetic per row); anything too large for it is far too
    large for ``decimal(8,2)`` too.
    """
    cut = F.regexp_extract(F.trim(_c(text)), r"^([0-9]+(?:\.[0-9]{1,3})?)[0-9]*\z", 1)
    return F.round(cut.try_cast("decimal(18,3)"), 2).try_cast(HOURS)


def date_text(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; null when the text has another shape or no such day.

    A cast reads this shape several times faster than a date pattern does.
    """
    t = _c(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def instant_text(text: Column | str) -> Column:
    """An ISO-8601 time with a UTC offset as the instant it denotes; null if unparsable."""
    t = _c(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def blank_to_null(text: Column | str) -> Column:
    t = _c(text)
    return F.when(t != "", t)


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(_c(day), "week")


def pack_genres(genres: Column | str) -> Column:
    """A genre list joined by ``_`` in order; an empty or missing list gives ``''``."""
    return F.coalesce(F.array_join(_c(genres), "_"), F.lit(""))


def unpack_genres(packed: Column | str) -> Column:
    """The inverse of :func:`pack_genres`: ``''`` means no genre."""
    return F.array_remove(F.split(F.coalesce(_c(packed), F.lit("")), "_"), "")


def daypart(airtime: Column | str) -> Column:
    """Time of day of a broadcast from its local ``HH:MM`` air time.

    morning 05-11, afternoon 12-16, evening 17-22, night otherwise, and
    unknown when the time is missing or empty.
    """
    t = _c(airtime)
    h = F.when(t.rlike(r"^[0-9]{1,2}:"), F.split(t, ":").getItem(0).try_cast("int"))
    return (
        F.when(h.isNull(), F.lit("unknown"))
        .when(h.between(5, 11), F.lit("morning"))
        .when(h.between(12, 16), F.lit("afternoon"))
        .when(h.between(17, 22), F.lit("evening"))
        .otherwise(F.lit("night"))
    )


def tenths_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to one decimal, as ``decimal(4,1)``.

    Both arguments are non-negative integers; the rounding is done in integer
    arithmetic, ``(20a + b) div 2b`` tenths, so no floating point or double
    rounding can move a value across a half. Null where the result has more
    than three digits before the point.
    """
    n = numerator.cast("long") * 20 + denominator.cast("long")
    d = denominator.cast("long") * 2
    tenths = ((n - F.pmod(n, d)) / d).cast("long")
    return (tenths.cast("decimal(20,0)") / 10).try_cast("decimal(4,1)")


def to_cents(hours: Column | str) -> Column:
    """Hours with two decimals as a whole number of hundredths."""
    return (_c(hours) * 100).cast("long")
