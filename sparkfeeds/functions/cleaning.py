"""Column expressions that clean raw feed text and convert it to typed values.

Every function here returns a ``Column`` built only from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation and run on the executors.

The rules follow the exports' conventions:

* a cell equal to one of the missing-value words is NULL; the match is exact and
  happens before any trimming (``nullify``);
* outer U+0020 spaces are then removed, while tabs and no-break spaces stay
  (``trim_spaces``); ``clean`` is the two steps together;
* numbers and times are converted leniently: text that is not a number or time
  becomes NULL, or fails the job when ``strict`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 words a pandas CSV reader treats as missing by default, the empty string included.
MISSING_WORDS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Surrounding white space that numeric conversions ignore: control characters and
# the ordinary space (U+0000 to U+0020), as Spark's own string casts do.
_EDGE_WS = r"^[\x00-\x20]+|[\x00-\x20]+$"
_WS = r"[\x00-\x20]*"

# A signed decimal number, optionally with an exponent: '5', '+5', '5.', '.5', '1.2E3'.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PADDED_NUMBER = f"^{_WS}{_NUMBER}{_WS}$"
# Zero written with any exponent ('0E100'), which a decimal cast refuses as too large.
_PADDED_ZERO = f"^{_WS}[+-]?(0+\\.?0*|\\.0+)([eE][+-]?[0-9]+)?{_WS}$"

# A signed decimal number without exponent, split into sign, integer digits (without
# leading zeros) and fraction. Replacing it by "$10$2" (sign, a zero, the digits) leaves
# the integer part truncated toward zero: '-5.7' -> '-05', '.5' -> '0', '+5.' -> '+05'.
# The lookahead requires a digit, so '+', '.' and spaces alone do not match.
_INTEGER_PART = f"^{_WS}(?=[+-]?\\.?[0-9])([+-]?)0*([0-9]*)(\\.[0-9]*)?{_WS}$"

# Timestamp text accepted by the forecast feed.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: Column | str, words: tuple[str, ...] = MISSING_WORDS) -> Column:
    """NULL when the cell exactly equals a missing-value word, else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin(*words), c)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def clean(c: Column | str, words: tuple[str, ...] = MISSING_WORDS) -> Column:
    """Missing-value words become NULL, then outer spaces are trimmed."""
    return trim_spaces(nullify(c, words))


def strip_edge_whitespace(c: Column | str) -> Column:
    """Remove surrounding control characters and spaces, as a numeric cast does."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def to_bigint(c: Column | str, strict: bool = False, words: tuple[str, ...] = MISSING_WORDS) -> Column:
    """Text to BIGINT as a non-ANSI cast does.

    A missing word is NULL. Otherwise surrounding white space is ignored and a signed
    decimal number ('+5', '5.', '-5.7', '.5') gives its integer part, truncated toward
    zero. Anything else ('1e3', '1,200', beyond 64 bits) is NULL. With ``strict`` a
    fraction, or any present text that would give NULL, fails the job.

    One regular-expression replacement and one cast per cell: text that does not match
    is cast as it is, and the cast refuses it.
    """
    present = nullify(c, words)
    value = F.regexp_replace(present, _INTEGER_PART, "$10$2").try_cast("bigint")
    if strict:
        bad = present.isNotNull() & (value.isNull() | present.contains("."))
        value = F.when(bad, F.raise_error(F.concat(F.lit("not a whole number: "), _col(c)))).otherwise(value)
    return value.cast("bigint")


def to_decimal(
    c: Column | str,
    precision: int = 15,
    scale: int = 4,
    strict: bool = False,
    words: tuple[str, ...] = MISSING_WORDS,
) -> Column:
    """Text to DECIMAL(precision, scale), rounding half away from zero.

    Surrounding white space is ignored; decimal and exponent forms are accepted
    ('1e3' gives 1000.0000). Text that is not a number, or overflows after rounding,
    is NULL, or fails the job when ``strict`` is set.
    """
    present = nullify(c, words)
    dtype = f"decimal({precision},{scale})"
    cast = F.coalesce(present.try_cast(dtype), F.when(present.rlike(_PADDED_ZERO), F.lit(0).cast(dtype)))
    value = F.when(present.rlike(_PADDED_NUMBER), cast)
    if strict:
        bad = present.isNotNull() & value.isNull()
        value = F.when(bad, F.raise_error(F.concat(F.lit("not a decimal number: "), _col(c)))).otherwise(value)
    return value.cast(f"decimal({precision},{scale})")


def to_double(c: Column | str, strict: bool = False, words: tuple[str, ...] = MISSING_WORDS) -> Column:
    """Cleaned text to DOUBLE: a decimal or exponent number, else NULL ('', '12,5', 'n/a')."""
    text = clean(c, words)
    value = F.when(text.rlike(_PADDED_NUMBER), text.try_cast("double"))
    if strict:
        bad = text.isNotNull() & value.isNull()
        value = F.when(bad, F.raise_error(F.concat(F.lit("not a number: "), _col(c)))).otherwise(value)
    return value.cast("double")


def to_timestamp_utc(c: Column | str, strict: bool = False, words: tuple[str, ...] = MISSING_WORDS) -> Column:
    """Cleaned 'yyyy-MM-dd HH:mm:ss' text read as UTC wall time, else NULL ('00:00.0').

    The explicit zone makes the result independent of the session time zone.
    """
    text = clean(c, words)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    value = F.when(text.rlike(TIMESTAMP_PATTERN), parsed)
    if strict:
        bad = text.isNotNull() & value.isNull()
        value = F.when(bad, F.raise_error(F.concat(F.lit("not a timestamp: "), _col(c)))).otherwise(value)
    return value.cast("timestamp")


def utc_text(ts: Column | str, fmt: str) -> Column:
    """Format a TIMESTAMP as UTC wall time whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def is_rejected(raw: Column | str, converted: Column, words: tuple[str, ...] = MISSING_WORDS) -> Column:
    """True when the cleaned text is present and not empty, yet converts to NULL."""
    cleaned = clean(raw, words)
    return cleaned.isNotNull() & (cleaned != "") & converted.isNull()
