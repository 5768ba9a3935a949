"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.  Calendar functions assume the
session time zone is UTC (see ``shopstream.session.prepare``); day rounding is
done on epoch microseconds and does not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_HALF_DAY = MICROS_PER_DAY // 2

_HEX = "[0-9a-fA-F]"
# A session id: 32 hex digits, plain or hyphenated 8-4-4-4-12, optionally in braces.
_UUID_BODY = f"(?:{_HEX}{{32}}|{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}})"
_CANONICAL_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
UUID_PATTERN = f"^(?:\\{{{_UUID_BODY}\\}}|{_UUID_BODY})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Integer division rounding towards minus infinity, exact for bigints.

    The remainder is removed first, so the decimal division that follows is
    exact and never rounds across an integer boundary.
    """
    v = value.cast("decimal(38,0)")
    d = (F.lit(divisor) if isinstance(divisor, int) else divisor).cast("decimal(38,0)")
    return ((v - F.pmod(v, d)) / d).cast("bigint")


def floor_to_multiple(value: Column, step: int) -> Column:
    """The greatest multiple of ``step`` not above ``value`` (bigint arithmetic)."""
    return value - F.pmod(value, F.lit(step))


def round_to_day(ts: Column | str) -> Column:
    """Round a timestamp to the nearest UTC midnight; exactly noon rounds up.

    Afternoon events therefore count toward the next day, like a chart that
    rounds times to whole days.
    """
    micros = F.unix_micros(_col(ts)) + F.lit(_HALF_DAY)
    return F.timestamp_micros(floor_to_multiple(micros, MICROS_PER_DAY))


def floor_to_month(ts: Column | str) -> Column:
    """The first instant of the timestamp's calendar month (session zone, UTC)."""
    return F.date_trunc("month", _col(ts))


def month_label(ts: Column | str) -> Column:
    """English three-letter month name, 'Jan' to 'Dec'."""
    return F.date_format(_col(ts), "MMM")


def time_gap_micros(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds, keeping fractions of a second."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def timestamp_from_hhmm(year: Column | str, month: Column | str, day: Column | str,
                        hhmm: Column | str) -> Column:
    """Midnight UTC of a date plus ``hhmm div 100`` hours and ``hhmm mod 100`` minutes.

    Hours of 24 or more roll into the following days; any NULL part gives NULL.
    """
    hhmm = _col(hhmm).cast("bigint")
    midnight = F.try_make_timestamp(_col(year), _col(month), _col(day),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    minutes = floor_div(hhmm, 100) * 60 + F.pmod(hhmm, F.lit(100))
    return F.timestamp_micros(F.unix_micros(midnight) + minutes * F.lit(60 * MICROS_PER_SECOND))


def canonical_uuid(raw: Column | str) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 form of a session id, NULL if not one.

    Case, braces and hyphens do not change which session an id names.
    """
    raw = _col(raw)
    digits = F.lower(F.regexp_replace(raw, "[{}-]", ""))
    hyphenated = F.regexp_replace(
        digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )
    return F.when(raw.rlike(UUID_PATTERN), hyphenated)


def packed_uuid(text: Column | str) -> Column:
    """``text`` as bytes for shuffles: half as long if it is a canonical UUID; ``unpacked_uuid`` gives it back."""
    text = _col(text)
    digits = F.unhex(F.translate(text, "-", ""))
    plain = F.concat(F.lit(b"\0"), text.cast("binary"))
    return F.when(text.rlike(_CANONICAL_UUID), F.concat(F.lit(b"\1"), digits)).otherwise(plain)


def unpacked_uuid(packed: Column | str) -> Column:
    """The text that ``packed_uuid`` packed."""
    packed = _col(packed)
    rest = F.substring(packed, 2, 2**31 - 1)
    digits = F.lower(F.hex(rest))
    groups = [F.substring(digits, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\1"), F.concat_ws("-", *groups)).otherwise(rest.cast("string"))


def share_tenths(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to tenths, as an exact bigint of tenths."""
    part = _col(part).cast("bigint")
    whole = _col(whole).cast("bigint")
    return floor_div(part * 2000 + whole, whole * 2)


def percent_label(name: Column | str, part: Column | str, whole: Column | str) -> Column:
    """Pie-slice label: the name (or 'NA'), a line feed, then the share in percent.

    The share is ``100 * part / whole`` rounded half up to one decimal and always
    printed with one decimal, e.g. ``purchase\\n77.8%``.  It is computed in exact
    integer arithmetic, so ties round the same way on every engine.
    """
    tenths = share_tenths(part, whole)
    number = F.concat(
        floor_div(tenths, 10).cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string")
    )
    return F.concat(F.coalesce(_col(name), F.lit("NA")), F.lit("\n"), number, F.lit("%"))


def millions_label(amount: Column | str) -> Column:
    """An amount in millions, rounded half up to one decimal, without grouping.

    ``amount`` is a decimal; the division by a million is exact at that scale,
    so the only rounding is the final one.  Zero never prints a minus sign.
    """
    millions = F.round(_col(amount) / F.lit(1_000_000).cast("decimal(7,0)"), 1)
    return millions.cast("decimal(38,1)").cast("string")
