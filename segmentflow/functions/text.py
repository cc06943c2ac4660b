"""Text cleaning and validation expressions used by the quality, feature and CRM jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a well-formed e-mail address: local part of letters, digits or ._%+-,
# '@', a domain of letters, digits or .-, a literal dot and two or more letters.
# \z anchors the very end, so a trailing line break does not pass.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# The product categories that the quality rules accept, written as the CRM writes them.
ALLOWED_CATEGORIES = ("Electronics", "Books", "Clothing", "Home & Kitchen")

# Category reported for anything outside the allowed list, null included.
OTHER_CATEGORY = "Other"

# A plain decimal number: optional sign, digits with at most one '.', optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normalize_email(c: str | Column) -> Column:
    """Trimmed, lower-cased e-mail; null when nothing is left, so it never matches."""
    cleaned = F.lower(strip_ws(c))
    return F.when(cleaned != "", cleaned)


def email_is_valid(c: str | Column) -> Column:
    return col_of(c).rlike(EMAIL_PATTERN)


def email_fails(c: str | Column) -> Column:
    """True for a non-null e-mail that is not well formed; null e-mails pass."""
    c = col_of(c)
    return c.isNotNull() & ~c.rlike(EMAIL_PATTERN)


def category_fails(c: str | Column, allowed=ALLOWED_CATEGORIES) -> Column:
    """True unless the value is exactly one of the allowed categories; null fails."""
    return ~F.coalesce(col_of(c).isin(list(allowed)), F.lit(False))


def category_message(c: str | Column) -> Column:
    return F.concat(F.lit("Invalid product category: "), F.coalesce(col_of(c), F.lit("None")))


def clean_category(c: str | Column, allowed=ALLOWED_CATEGORIES, other: str = OTHER_CATEGORY) -> Column:
    """Trimmed value matched case-insensitively to an allowed category, else ``other``."""
    key = F.lower(F.trim(col_of(c)))
    expr = None
    for name in allowed:
        cond = key == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))


def price_value(c: str | Column) -> Column:
    """The price as a double when it is a finite number above zero, else null."""
    text = F.trim(col_of(c))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    ok = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))) & (value > 0)
    return F.when(ok, value)


def price_fails(c: str | Column) -> Column:
    """True for a missing, non-numeric, non-finite or non-positive price."""
    return price_value(c).isNull()


def blank(c: str | Column) -> Column:
    """Null, or nothing but spaces."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def usable_double(c: str | Column) -> Column:
    """The value unless it is null or NaN."""
    c = col_of(c)
    return F.when(c.isNotNull() & ~F.isnan(c), c)
