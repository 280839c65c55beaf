"""Column expressions shared by the cleaning jobs, the star schema and the KPIs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Helpers take a column name or SQL expression text (``str``) or a
``Column``; given text they build the whole expression as one SQL expression,
which is much cheaper to construct than many small ``Column`` operations. Two
details matter for exact results:

* Money is cleaned from doubles with the float rounding of the source exports
  (scale by 100 in double precision, round half to even) and is exact decimal
  from then on.
* Ratios shown to users are rounded to two places half away from zero from the
  exact quotient. Spark's decimal division keeps only as many digits as the
  result type allows, so rounding its result again can be off by a cent; the
  helper ``rounded_ratio`` rounds the exact rational instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_PER_DAY = 86_400_000_000


def zero_pad(col: Column | str, width: int = 5) -> Column:
    """Left-pad with '0' to ``width`` characters; longer values are kept whole, NULL stays NULL."""
    if isinstance(col, str):
        return F.expr(f"lpad({col}, greatest({width}, length({col})), '0')")
    return F.lpad(col, F.greatest(F.lit(width), F.length(col)), "0")


def parse_timestamp(col: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse text to a zone-less timestamp; NULL stays NULL, malformed text raises.

    Without a zone, the same wall-clock value comes back whatever the session
    time zone is, including across daylight-saving changes.
    """
    if isinstance(col, str):
        parsed = f"to_timestamp_ntz({col}, '{fmt}')"
        return F.expr(f"CASE WHEN {col} IS NOT NULL AND {parsed} IS NULL "
                      f"THEN raise_error(concat('malformed timestamp: ', {col})) ELSE {parsed} END")
    c = col
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("malformed timestamp: "), c))
                  ).otherwise(parsed)


def _micros_of_day(t: Column) -> Column:
    return (F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` of zone-less timestamps, whatever the session zone.

    Built from calendar parts (days between the dates, then time of day), so a
    wall-clock time that does not exist in the session's zone, such as the
    hour skipped by a daylight-saving change, counts like any other.
    """
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(_micros_between_sql(start, end))
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * MICROS_PER_DAY + _micros_of_day(e) - _micros_of_day(s)


def _micros_of_day_sql(t: str) -> str:
    return (f"(CAST(hour({t}) AS BIGINT) * 3600000000 + CAST(minute({t}) AS BIGINT) * 60000000"
            f" + CAST(date_part('SECOND', {t}) * 1000000 AS BIGINT))")


def _micros_between_sql(start: str, end: str) -> str:
    return (f"(CAST(datediff(to_date({end}), to_date({start})) AS BIGINT) * {MICROS_PER_DAY}"
            f" + {_micros_of_day_sql(end)} - {_micros_of_day_sql(start)})")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (negative when reversed)."""
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(f"CAST(floor({_micros_between_sql(start, end)} / {MICROS_PER_DAY}) AS INT)")
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def date_key(col: Column | str) -> Column:
    """Integer YYYYMMDD of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_quarter(col: Column | str) -> Column:
    """Quarter label such as '2017-Q2'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("%04d-Q%d", F.year(c), F.quarter(c))


def year_month(col: Column | str) -> Column:
    """Month label such as '2017-05'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def quarter_index(col: Column | str) -> Column:
    """4 x year + quarter: consecutive quarters differ by one, also across years."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 4 + F.quarter(c)


def day_of_week(col: Column | str) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.dayofweek(c) - 1).cast("int")


def padded_name(col: Column | str, pattern: str) -> Column:
    """English month ('MMMM') or day ('EEEE') name, blank-padded to 9 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rpad(F.date_format(c, pattern), 9, " ")


def round_money(col: Column | str, precision: int = 10) -> Column:
    """Round a double to cents as the float source does (x * 100, half to even), as decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.rint(c * F.lit(100.0)) / F.lit(100.0)).cast(f"decimal({precision},2)")


def _unscaled(col: Column, scale: int) -> Column:
    """The exact integer col * 10^scale as decimal(38,0)."""
    if scale:
        col = col * F.lit(10 ** scale)
    return col.cast("decimal(38,0)")


def rounded_ratio(num: Column | str, den: Column | str, num_scale: int = 0, den_scale: int = 0,
                  places: int = 2) -> Column:
    """num / den rounded to ``places`` half away from zero, exactly, as decimal(38, places).

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for
    integers). NULL when either input is NULL or ``den`` is 0. Both sides are
    scaled to integers; the exact remainder then decides the rounding step.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_rounded_ratio_sql(num, den, num_scale, den_scale, places))
    num = F.expr(num) if isinstance(num, str) else num
    den = F.expr(den) if isinstance(den, str) else den
    a = _unscaled(num, num_scale)
    b = _unscaled(den, den_scale)
    shift = den_scale - num_scale + places
    if shift > 0:
        a = (a * F.lit(10 ** shift).cast("decimal(38,0)")).cast("decimal(38,0)")
    elif shift < 0:
        b = (b * F.lit(10 ** (-shift)).cast("decimal(38,0)")).cast("decimal(38,0)")
    remainder = a % b
    # a - remainder is a multiple of b, so this division is exact.
    truncated = ((a - remainder) / b).cast("decimal(38,0)")
    away = F.when((a < 0) == (b < 0), F.lit(1)).otherwise(F.lit(-1))
    rounded = F.when(F.abs(remainder) * 2 >= F.abs(b), truncated + away).otherwise(truncated)
    if places:
        rounded = rounded * F.lit(Decimal(1).scaleb(-places))
    return F.when(b != 0, rounded.cast(f"decimal(38,{places})"))


def _rounded_ratio_sql(num: str, den: str, num_scale: int, den_scale: int, places: int) -> str:
    """SQL text of ``rounded_ratio`` (same steps, one expression)."""
    def unscaled(x: str, scale: int) -> str:
        return f"CAST(({x}) * {10 ** scale} AS DECIMAL(38,0))" if scale else f"CAST(({x}) AS DECIMAL(38,0))"

    a, b = unscaled(num, num_scale), unscaled(den, den_scale)
    shift = den_scale - num_scale + places
    if shift > 0:
        a = f"CAST({a} * CAST({10 ** shift} AS DECIMAL(38,0)) AS DECIMAL(38,0))"
    elif shift < 0:
        b = f"CAST({b} * CAST({10 ** -shift} AS DECIMAL(38,0)) AS DECIMAL(38,0))"
    remainder = f"({a} % {b})"
    truncated = f"CAST(({a} - {remainder}) / {b} AS DECIMAL(38,0))"
    away = f"CASE WHEN ({a} < 0) = ({b} < 0) THEN 1 ELSE -1 END"
    rounded = f"CASE WHEN abs({remainder}) * 2 >= abs({b}) THEN {truncated} + {away} ELSE {truncated} END"
    if places:
        rounded = f"({rounded}) * {Decimal(1).scaleb(-places)}"
    return f"CASE WHEN {b} != 0 THEN CAST({rounded} AS DECIMAL(38,{places})) END"


def pct_change(current: Column | str, previous: Column | str, scale: int = 0) -> Column:
    """(current - previous) x 100 / previous, rounded to 2 places; NULL if previous is NULL or 0.

    Pass ``previous`` as a column reference (not a window expression), since it
    appears several times in the result.
    """
    if isinstance(current, str) and isinstance(previous, str):
        return rounded_ratio(f"(({current}) - ({previous})) * 100", previous, scale, scale)
    current = F.col(current) if isinstance(current, str) else current
    previous = F.col(previous) if isinstance(previous, str) else previous
    return rounded_ratio((current - previous) * F.lit(100), previous, scale, scale)


def pct_of(part: Column | str, whole: Column | str, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """part x 100 / whole, rounded to 2 places; NULL if whole is NULL or 0."""
    if isinstance(part, str) and isinstance(whole, str):
        return rounded_ratio(f"({part}) * 100", whole, part_scale, whole_scale)
    part = F.col(part) if isinstance(part, str) else part
    return rounded_ratio(part * F.lit(100), whole, part_scale, whole_scale)
