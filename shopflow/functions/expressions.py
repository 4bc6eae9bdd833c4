"""Column expressions used by the jobs.  All are built-in Spark expressions.

They run inside whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wallet address: optional '0x', then exactly forty hexadecimal digits.
WALLET_PATTERN = r"^(0x)?[0-9a-fA-F]{40}\z"

# The e-mail shape accepted at registration and sign-in.  It is matched from the
# first character only, so trailing text passes; \b is a Unicode word boundary.
EMAIL_PATTERN = r"(?U)^\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b"

# A decimal number: sign, digits, optional point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer written as text: optional sign, then decimal digits.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"
POSITIVE_INTEGER_TEXT_PATTERN = r"^\+?0*[1-9][0-9]*$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (Unicode aware), like Python's str.strip()."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """NULL or the empty string: how a form field counts as missing."""
    return col.isNull() | (col == "")


def positive_price(text: Column) -> Column:
    """Parse a catalog price: a finite decimal above 0, else NULL."""
    t = strip_space(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when((value > 0) & ~F.isnan(value) & (value < float("inf")), value)


def json_positive_int(v: Column) -> Column:
    """Read a JSON value (a VARIANT) as a positive integer, else NULL.

    Integers count as themselves, numbers with a fraction are truncated toward
    zero, true is 1 and false 0, strings must be an optional sign and decimal
    digits (white space around them is ignored).  JSON null, other strings,
    lists and objects give NULL, as do values beyond the BIGINT range.
    """
    kind = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_double = F.try_variant_get(v, "$", "double")
    text = strip_space(F.try_variant_get(v, "$", "string"))
    value = (F.when(kind == "BIGINT", as_long)
             .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
                   F.when(F.abs(as_double) < 9.2e18, F.floor(as_double).cast("bigint")))
             .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(0))
             .when(kind == "STRING", F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))))
    return F.when(value > 0, value.cast("bigint"))


def json_is_positive_int(v: Column) -> Column:
    """Whether ``json_positive_int`` reads a value as a positive integer, of any size."""
    kind = F.schema_of_variant(v)
    text = strip_space(F.try_variant_get(v, "$", "string"))
    return F.coalesce(F.when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double") >= 1)
                      .when(kind == "STRING", text.rlike(POSITIVE_INTEGER_TEXT_PATTERN))
                      .otherwise(json_positive_int(v).isNotNull()), F.lit(False))


def json_field(obj: Column, name: str) -> Column:
    """A field of a JSON object as VARIANT: NULL when absent, a JSON null stays a value."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_is_missing(v: Column) -> Column:
    """A JSON field counts as missing when absent or the empty string."""
    return v.isNull() | ((F.schema_of_variant(v) == "STRING") &
                         (F.try_variant_get(v, "$", "string") == ""))


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_wallet(col: Column) -> Column:
    return F.coalesce(col.rlike(WALLET_PATTERN), F.lit(False))


def normalize_wallet(col: Column) -> Column:
    """Lower case with the '0x' prefix; NULL when the text is not a wallet."""
    low = F.lower(col)
    return F.when(is_wallet(col), F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low)))


def is_email(col: Column) -> Column:
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))


def email_key(col: Column) -> Column:
    """E-mails compare ignoring case."""
    return F.lower(col)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its whole UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def iso_midnight(date: Column) -> Column:
    """A date printed as an ISO 8601 UTC timestamp at midnight."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T00:00:00Z"))


def contains_term(text: Column, term: str) -> Column:
    """Case-insensitive containment where '%' and '_' in the term are wildcards."""
    return F.ilike(text, F.lit(f"%{term}%"))


def ends_with_term(text: Column, term: str) -> Column:
    """Case-insensitive suffix match, with the same wildcards."""
    return F.ilike(text, F.lit(f"%{term}"))


def share(amount: Column, percent: int) -> Column:
    """Whole-unit share of an amount, rounded down, in exact integer arithmetic.

    The 64-bit multiplication raises on overflow (ANSI mode) instead of
    wrapping; the division is done in decimal so no precision is lost.
    """
    product = amount * F.lit(percent).cast("bigint")
    return F.floor(product.cast("decimal(20,0)") / F.lit(100)).cast("bigint")
