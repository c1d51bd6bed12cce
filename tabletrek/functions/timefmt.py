"""Column expressions for durations, exact ratios and display strings.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Ratios are computed from exact integer sums and rounded half
up exactly once; display strings never truncate hours (``838:59:59`` is not a
ceiling) and a null input gives a null string rather than the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start, end) -> Column:
    """Exact difference ``end - start`` in microseconds (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_seconds(start, end) -> Column:
    """Whole seconds from start to end, fraction dropped toward zero.

    00.9 to 02.1 is 1 second; subtracting epoch seconds would give 2.
    """
    return (elapsed_micros(start, end) / F.lit(MICROS_PER_SECOND)).cast("long")


def scaled_to_time(units, digits: int) -> Column:
    """Render a non-negative count of ``10**-digits`` seconds as HH:MM:SS[.f].

    Hours have at least two digits and are never capped.
    """
    u = _col(units).cast("long")
    one = 10 ** digits
    h = F.floor(u / F.lit(3600 * one)).cast("long")
    m = F.pmod(F.floor(u / F.lit(60 * one)).cast("long"), F.lit(60))
    s = F.pmod(F.floor(u / F.lit(one)).cast("long"), F.lit(60))
    if digits == 0:
        text = F.format_string("%02d:%02d:%02d", h, m, s)
    else:
        frac = F.pmod(u, F.lit(one))
        text = F.format_string(f"%02d:%02d:%02d.%0{digits}d", h, m, s, frac)
    return F.when(u.isNotNull(), text)


def sec_to_time(seconds) -> Column:
    """Whole seconds as HH:MM:SS (16105 gives 04:28:25)."""
    return scaled_to_time(seconds, 0)


def micros_to_time(micros) -> Column:
    """A microsecond duration as HH:MM:SS.ffffff."""
    return scaled_to_time(micros, 6)


def ratio_scaled(numerator, denominator, digits: int) -> Column:
    """``round_half_up(n / d * 10**digits)`` as an exact long; null for d = 0.

    Works on non-negative integers of any size representable as DECIMAL(38,0):
    the integral part and the remainder are computed exactly, so the result is
    rounded once from the exact quotient, never from an intermediate.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    safe_d = F.when(d != 0, d)
    scale = 10 ** digits
    rem = F.pmod(n, safe_d)
    whole = _exact_div(n, rem, safe_d)
    top = rem * F.lit(2 * scale) + safe_d
    bottom = F.lit(2) * safe_d
    frac = _exact_div(top, F.pmod(top, bottom), bottom)
    return (whole * F.lit(scale) + frac).cast("long")


def _exact_div(n: Column, rem: Column, d: Column) -> Column:
    """Integer quotient of n by d given ``rem = n mod d``; exact in decimals."""
    return ((n - rem) / d).cast("long")


def safe_ratio(numerator, denominator, digits: int = 4) -> Column:
    """n / d rounded half up to ``digits`` places as DOUBLE; null when d = 0."""
    return (ratio_scaled(numerator, denominator, digits).cast("double")
            / F.lit(float(10 ** digits)))


def format_scaled(units, digits: int) -> Column:
    """Group thousands of a non-negative ``10**-digits`` count: 1024 -> '1,024'."""
    u = _col(units).cast("long")
    if digits == 0:
        text = F.format_number(u, 0)
    else:
        one = 10 ** digits
        whole = F.floor(u / F.lit(one)).cast("long")
        frac = F.pmod(u, F.lit(one))
        text = F.concat(F.format_number(whole, 0), F.lit("."),
                        F.format_string(f"%0{digits}d", frac))
    return F.when(u.isNotNull(), text)


def format_grouped(value, digits: int = 0) -> Column:
    """FORMAT(x, d) for non-negative integers: thousands separators, d decimals."""
    return format_scaled(_col(value).cast("long") * F.lit(10 ** digits), digits)


def log_timestamp(clock=None) -> Column:
    """Event time truncated to the whole second (the ledger's clock)."""
    base = F.localtimestamp() if clock is None else _col(clock).cast("timestamp_ntz")
    return F.date_trunc("second", base).cast("timestamp_ntz")
