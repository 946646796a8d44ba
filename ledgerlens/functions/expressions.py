"""Column expressions shared by the ledger operators.

Everything here returns a native Spark ``Column`` so that the expressions stay
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive (wall-clock) timestamp.

    Built from the calendar date and the time of day, so the session time zone
    (and any daylight-saving shift in it) never enters the arithmetic.
    """
    t = col_(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0 days, unlike ``datediff`` which counts the
    calendar boundary. Negative spans round towards minus infinity.
    """
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_days_fraction(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from ``start`` to ``end`` with the fraction kept."""
    return (elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))).cast("double")


def elapsed_days_trunc(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from ``start`` to ``end`` truncated towards zero."""
    return elapsed_days_fraction(start, end).cast("bigint")


def month_key(ts: Column | str) -> Column:
    """Calendar month of a timestamp written ``yyyy-MM``."""
    return F.date_format(col_(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(col_(ts)), "month")


def month_index(later: Column | str, earlier: Column | str) -> Column:
    """1-based calendar-month distance: the same month is 1."""
    later, earlier = col_(later), col_(earlier)
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier)) + 1
    ).cast("int")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round halves away from zero (Spark's ``round``), kept as double."""
    return F.round(col_(c).cast("double"), digits)


MONEY_TYPE = "decimal(38,6)"


def money_sum(c: Column | str) -> Column:
    """Sum of an amount as an exact decimal (6 places).

    Double sums depend on the order rows are added, so a total that is rounded
    afterwards could move by a cent between runs or partitionings; a decimal
    sum cannot.
    """
    return F.sum(col_(c).cast(MONEY_TYPE))


def rounded_money_sum(c: Column | str, digits: int = 2) -> Column:
    """``round(sum(c), digits)`` with halves away from zero, as double."""
    return F.round(money_sum(c), digits).cast("double")


def rounded_ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` of exact numbers rounded once, halves away from zero, as double.

    A decimal quotient is itself cut to some places, and rounding it again can
    turn 0.00499999 into 0.01. Here the last kept place is counted in whole
    numbers instead. Null when ``den`` is 0 or null; ``den`` is not negative.
    """
    num, den = col_(num).cast("decimal(28,6)"), F.nullif(col_(den).cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    doubled = F.abs(num) * F.lit(2 * 10**digits)
    places = F.call_function("div", doubled + den, den * F.lit(2))
    return F.signum(num.cast("double")) * places / F.lit(float(10**digits))


def rounded_money_avg(c: Column | str, digits: int = 2) -> Column:
    """``round(avg(c), digits)`` over an exact decimal sum, as double."""
    return rounded_ratio(money_sum(c), F.count(col_(c)), digits)


def is_cancellation(invoice_no: Column | str) -> Column:
    """True when an invoice number starts with ``C`` or ``c``; never null."""
    c = col_(invoice_no)
    return F.coalesce(c.startswith("C") | c.startswith("c"), F.lit(False))


def positive(c: Column | str) -> Column:
    """``c > 0`` that is false for null and NaN (Spark orders NaN above all)."""
    c = col_(c)
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """Turns +/-infinity and NaN into null, leaving other values alone."""
    c = col_(c).cast("double")
    return F.when(
        c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf")), F.lit(None)
    ).otherwise(c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def first_match(pairs: list[tuple[Column, str]], default: str | None) -> Column:
    """CASE WHEN chain: the label of the first true condition."""
    out = None
    for cond, label in pairs:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def band_label(score: Column | str, bands: list[tuple[int, int, str]]) -> Column:
    """Label an integer score by inclusive ``(low, high, label)`` bands."""
    s = col_(score)
    return first_match([((s >= lo) & (s <= hi), label) for lo, hi, label in bands], None)


def count_below(value: Column | str, thresholds: list[float | Column], rel_tol: float = 1e-9) -> Column:
    """Number of thresholds strictly below ``value``.

    A value within ``rel_tol`` (relative) of a threshold counts as equal to it,
    so floating-point noise in a quantile cannot move a boundary value.
    """
    v = col_(value).cast("double")
    total = F.lit(0)
    for t in thresholds:
        tl = t if isinstance(t, Column) else F.lit(float(t))
        below = (tl < v) & (F.abs(v - tl) > F.lit(rel_tol) * F.greatest(F.abs(tl), F.abs(v)))
        total = total + F.coalesce(below, F.lit(False)).cast("int")
    return total


def compute_once(df, **columns: Column):
    """Add columns through a one-row generator so each is evaluated once.

    The optimizer may push a filter below a projection by copying the
    projected expression into the filter; for costly expressions (regex field
    splitting, JSON parsing) referenced by many checks that evaluates them
    many times per row. Filters cannot be pushed below a generator's outputs,
    so columns produced this way are computed exactly once.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select("*", F.inline(packed))
