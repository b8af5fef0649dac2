"""Column-level building blocks: paid filter, sale test, calendar buckets,
exact rounded ratios and orderable ranking keys.

All of them are plain ``pyspark.sql.functions`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media that are not paid traffic; compared exactly, case-sensitively.
UNPAID_MEDIA = ("organic",)
# CRM closing reason and pipeline status that mark a successful sale.
SALE_REASON = "Успешная продажа"
SALE_STATUS = 142
LOST_STATUS = 143
# Ad sources of the time-to-lead report.
AD_SOURCES = ("yandex", "vk", "telegram")



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium", unpaid: tuple[str, ...] = UNPAID_MEDIA) -> Column:
    """True for a visit whose medium is present and not an unpaid medium."""
    m = col(medium)
    return m.isNotNull() & ~m.isin(*unpaid)


def is_sale(reason: str | Column = "closing_reason", status: str | Column = "status_id",
            sale_reason: str = SALE_REASON, sale_status: int = SALE_STATUS) -> Column:
    """True when the reason is the sale text or the status is the sale status.

    NULL inputs compare false, so the result is never NULL.
    """
    return F.coalesce((col(reason) == sale_reason) | (col(status) == sale_status), F.lit(False))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, independent of the
    session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return ((col(ts) - epoch).cast("decimal(20,6)") * 1_000_000).cast("long")


def interval_hours(interval: Column) -> Column:
    """A day-to-second interval as fractional hours."""
    return interval.cast("decimal(20,6)").cast("double") / 3600.0


def interval_days(interval: Column) -> Column:
    """A day-to-second interval as fractional days."""
    return interval.cast("decimal(20,6)").cast("double") / 86400.0


def micros_to_interval(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros` for differences: micros as an interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros.cast("decimal(20,6)") / 1_000_000)


def day_of(ts: str | Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(col(ts))


def monday_of(day: str | Column) -> Column:
    """The Monday on or before a day."""
    return F.trunc(F.to_date(col(day)), "week")


def month_of(day: str | Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(col(day)), "month")


def week_block_text(day: str | Column) -> Column:
    """Seven-day block of the year counted from 1 January, as text '01'..'53'.

    Block ``n`` holds days ``7(n-1)+1 .. 7n`` of the year; the year itself is
    dropped, so equal blocks of different years share a label.
    """
    d = F.to_date(col(day))
    return F.lpad((F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("string"), 2, "0")


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides are integers (counts and whole money); the division is done in
    exact integer arithmetic so no intermediate rounding can move the result.
    Returns NULL when the denominator is 0 or NULL.
    """
    factor = 10 ** scale
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    # Decimal division rounds its result, so the remainder is taken off first.
    above, below = F.abs(n) * (2 * factor) + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0))
    magnitude = (above - above % below) / below
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / factor)


def null_last_key(c: str | Column) -> list[Column]:
    """Two key parts ordering a value ascending with NULL after every value."""
    c = col(c)
    return [c.isNull(), c]


def latest_first_key(ts: str | Column, ties: tuple[str, ...] = ("source", "medium", "campaign"),
                     null_time_first: bool = True) -> Column:
    """Orderable struct whose minimum is the latest row.

    Order: NULL time first (when ``null_time_first``), then time descending,
    then each tie column ascending with NULLs last.  Used with ``F.min`` so the
    pick is an aggregate with map-side partial aggregation.
    """
    t = col(ts)
    parts = []
    if null_time_first:
        parts.append(t.isNotNull().alias("t_present"))
    parts.append((-epoch_micros(t)).alias("t_desc"))
    for i, name in enumerate(ties):
        isnull, value = null_last_key(name)
        parts += [isnull.alias(f"tie{i}_null"), value.alias(f"tie{i}")]
    return F.struct(*parts)


def earliest_first_key(ts: str | Column, ties: tuple[str, ...] = ("source", "medium", "campaign")) -> Column:
    """Orderable struct whose minimum is the earliest row, ties ascending, NULLs last."""
    parts = [epoch_micros(ts).alias("t_asc")]
    for i, name in enumerate(ties):
        isnull, value = null_last_key(name)
        parts += [isnull.alias(f"tie{i}_null"), value.alias(f"tie{i}")]
    return F.struct(*parts)
