"""Strict text-to-value parsing for message and landing fields.

Spark's casts are lenient (``'1.5d'`` or ``'2025'`` cast fine), so every
parser first checks the text against the form the feeds promise and only
then casts. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .bars import col_of

# A decimal or exponent number with optional sign and surrounding space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# The not-a-number marker, any case.
NAN_PATTERN = r"^\s*[nN][aA][nN]\s*$"
# An optionally signed whole number.
WHOLE_PATTERN = r"^\s*[+-]?\d+\s*$"
# ISO-8601 date or date-time, optional fraction and zone.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
               r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
               r"(Z|[+-]\d{2}(:?\d{2})?)?$")
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"

# Words Spark and the feeds read as booleans.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]



# Characters a decimal or exponent number may contain, surrounding space included.
NUMBER_CHARS = "0123456789.eE+- \t\r\n\x0b\x0c"
WHOLE_CHARS = "0123456789+- \t\r\n\x0b\x0c"
SPACE_CHARS = " \t\r\n\x0b\x0c"


def _only(x: Column, chars: str) -> Column:
    return F.translate(x, chars, "") == ""


def is_number(c: str | Column) -> Column:
    """Text of the NUMBER_PATTERN form.

    Written as a character-set test plus Spark's cast, which together
    accept exactly that form, because both are cheap and code-generated
    while a regular expression per field is not.
    """
    x = col_of(c)
    return _only(x, NUMBER_CHARS) & x.try_cast("double").isNotNull()


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(col_of(c), F.lit(SPACE_CHARS))


def is_nan_text(c: str | Column) -> Column:
    return F.lower(trimmed(c)) == "nan"


def parse_double(c: str | Column) -> Column:
    """Value of decimal or exponent text; NULL for 'nan' and anything else."""
    x = col_of(c)
    return F.when(is_number(x), x.try_cast("double")).otherwise(F.lit(None).cast("double"))


def double_casts(c: str | Column) -> Column:
    """True when the text is a number or 'nan' (which reads as NULL)."""
    x = col_of(c)
    return F.coalesce(is_number(x) | is_nan_text(x), F.lit(False))


def parse_finite_or_zero(c: str | Column) -> Column:
    """The finite value of numeric text, else 0.0."""
    v = parse_double(c)
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(finite, v).otherwise(F.lit(0.0))


def parse_long(c: str | Column) -> Column:
    """BIGINT of whole-number text (WHOLE_PATTERN); NULL for '100.0' and anything else."""
    x = col_of(c)
    return F.when(_only(x, WHOLE_CHARS), x.try_cast("bigint"))


def long_casts(c: str | Column) -> Column:
    return F.coalesce(parse_long(c).isNotNull(), F.lit(False))


def parse_bool(c: str | Column) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case, trimmed; else NULL."""
    w = F.lower(trimmed(c))
    return (F.when(w.isin(TRUE_WORDS), F.lit(True))
            .when(w.isin(FALSE_WORDS), F.lit(False)))


def truthy(c: str | Column) -> Column:
    """Python-style truthiness of text: any non-empty text is true."""
    x = col_of(c)
    return F.coalesce(F.length(x) > 0, F.lit(False))


def parse_iso_timestamp(c: str | Column) -> Column:
    """Instant of ISO-8601 text; no zone means UTC, a date alone is midnight UTC."""
    text = trimmed(c)
    # Spark reads a time with a zone only if it has seconds.
    s = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    with_zone = (F.when(s.rlike(DATE_ONLY_PATTERN), F.concat(s, F.lit("T00:00:00Z")))
                 .when(s.rlike(ZONE_PATTERN), s)
                 .otherwise(F.concat(s, F.lit("Z"))))
    return F.when(text.rlike(ISO_PATTERN), with_zone.try_cast("timestamp"))


def empty_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(x != "", x)


def decode_utf8(c: str | Column) -> Column:
    """UTF-8 text of bytes; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def number_text(c: str | Column) -> Column:
    """Text of a number that reads back as the same value; NULL stays NULL."""
    return col_of(c).cast("string")


def join_fields(fields: list[Column], sep: str = ",") -> Column:
    """Join fields with a separator, keeping an empty slot for each NULL."""
    return F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
