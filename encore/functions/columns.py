"""Scalar column functions: time conversion, calendar parts, cleaning and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

def EPOCH() -> Column:
    """Start of the Unix epoch as a zone-less timestamp.  Adding milliseconds to
    it gives UTC wall-clock time whatever the session time zone is."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Decimal type for durations and lengths: the raw values carry five decimals.
EXACT = "decimal(18,5)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds to UTC wall-clock time (timestamp_ntz), keeping ms."""
    return F.timestamp_add("MILLISECOND", _col(c), EPOCH())


def epoch_ms_to_second(c: ColumnOrName) -> Column:
    """Epoch milliseconds to UTC wall-clock time with the milliseconds dropped."""
    return F.timestamp_add("SECOND", F.floor(_col(c) / 1000), EPOCH())


def utc_day(ts_ms: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def calendar_parts(c: ColumnOrName) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp."""
    c = _col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
    }


def weekday_number(c: ColumnOrName, convention: str = "mon0") -> Column:
    """Day of the week under one of four numbering conventions.

    ``mon0``: Monday = 0 .. Sunday = 6; ``sun1``: Sunday = 1 .. Saturday = 7;
    ``sun0``: Sunday = 0 .. Saturday = 6; ``week``: the ISO week number, which
    reproduces a loader that filled the weekday column with the week.
    """
    c = _col(c)
    if convention == "mon0":
        return F.weekday(c)
    if convention == "sun1":
        return F.dayofweek(c)
    if convention == "sun0":
        return F.dayofweek(c) - 1
    if convention == "week":
        return F.weekofyear(c)
    raise ValueError(f"unknown weekday convention {convention!r}")


def whole_number(c: ColumnOrName, allow_fraction_zero: bool = False, type_name: str = "int") -> Column:
    """Text holding a whole number as an int; anything else gives NULL.

    Only ASCII digits are accepted.  With ``allow_fraction_zero`` a zero
    fraction such as ``'12.0'`` is accepted too, as spreadsheets write it.
    """
    c = _col(c)
    if not allow_fraction_zero:
        return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(type_name))
    pattern = r"^[0-9]+(\.0*)?\z"
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(c.rlike(pattern), digits.try_cast("decimal(38,0)").try_cast(type_name))


def cast_value(c: ColumnOrName, type_name: str) -> Column:
    """Convert a value to ``type_name``; a value that does not convert is NULL
    instead of failing the job (numbers to float, ids to text, and so on)."""
    return _col(c).try_cast(type_name)


def exact_decimal(c: ColumnOrName, scale: int = 5) -> Column:
    """A floating value as an exact decimal with ``scale`` decimals."""
    return _col(c).cast(f"decimal(18,{scale})")


def round_to_scale(c: ColumnOrName, scale: int = 0) -> Column:
    """Round half away from zero to ``scale`` decimals, as a decimal."""
    return _col(c).cast(f"decimal(18,{scale})")


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_blank(c: ColumnOrName) -> Column:
    """True for empty or all-whitespace text, NULL for NULL."""
    return ~_col(c).rlike(r"\S")


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty and all-whitespace text becomes NULL; other text is kept as is."""
    c = _col(c)
    return F.when(F.ltrim(c, F.lit(" \t\n\x0b\f\r")) != "", c)


def truncate_to_width(c: ColumnOrName, width: int = 256) -> Column:
    """Cut text to at most ``width`` UTF-8 bytes without splitting a character.

    A character takes at most four bytes, so the longest of the byte prefixes
    of length ``width`` down to ``width - 3`` that is valid UTF-8 is the answer.
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    prefixes = [
        F.try_validate_utf8(F.substring(raw, 1, n).cast("string"))
        for n in range(width, width - 4, -1)
    ]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*prefixes))


def timestamp_text(c: ColumnOrName, millis: bool = False) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` (with ``.SSS`` when
    ``millis``), rendered without any time-zone conversion, so wall-clock times
    inside a daylight-saving gap of the session zone are kept as they are."""
    c = _col(c)
    seconds = F.substring(c.cast("string"), 1, 19)
    if not millis:
        return seconds
    ms = (F.date_part(F.lit("SECOND"), c) * 1000).cast("int") % 1000
    return F.when(c.isNotNull(), F.concat(seconds, F.lit("."), F.lpad(ms.cast("string"), 3, "0")))


def hash_key(session: ColumnOrName, start_time: ColumnOrName) -> Column:
    """Lower-case hex md5 of the session id text followed by the start time text.

    The time is rendered as ``yyyy-MM-dd HH:mm:ss``; NULL in either gives NULL.
    """
    return F.md5(F.concat(_col(session).cast("string"), timestamp_text(start_time)))


def arrival_order(*cols: str) -> Column:
    """Struct that orders rows by arrival: by default arrived_at, then file and line."""
    names = cols or ("arrived_at", "src_file", "src_line")
    return F.struct(*[F.col(n) for n in names])
