"""Cleansing rules as Column expressions.

Each function takes and returns Columns, so a silver table is one projection
over its bronze table.  Trimming removes the space character U+0020 only;
tabs and other white space stay, as in the warehouse's text rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code decoders: the raw code, spaces trimmed and upper-cased, mapped to its word.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Sport", "T": "Touring"}
# ERP gender synonyms.
ERP_GENDER_WORDS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
# Country codes standardized to names; any other value passes through trimmed.
COUNTRY_CODES = {"Germany": ("DE",), "United States": ("US", "USA")}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Removes leading and trailing U+0020 only."""
    return F.trim(col_of(c))


def normalized_code(c) -> Column:
    return F.upper(F.trim(col_of(c)))


def decode(c, codes: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Maps a trimmed, upper-cased code to its word; anything else is `default`."""
    code = normalized_code(c)
    expr = None
    for key, word in codes.items():
        expr = F.when(code == key, word) if expr is None else expr.when(code == key, word)
    return expr.otherwise(default)


def decode_marital_status(c) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c) -> Column:
    """F and M decode; the full word `Male` is not a CRM code and gives n/a."""
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def normalize_erp_gender(c) -> Column:
    code = normalized_code(c)
    expr = None
    for word, synonyms in ERP_GENDER_WORDS.items():
        cond = code.isin(*synonyms)
        expr = F.when(cond, word) if expr is None else expr.when(cond, word)
    return expr.otherwise(NOT_AVAILABLE)


def normalize_country(c) -> Column:
    """DE, US and USA (any case) become names; blank or NULL is n/a; the rest passes trimmed."""
    trimmed = trim_spaces(c)
    code = F.upper(trimmed)
    expr = None
    for name, codes in COUNTRY_CODES.items():
        cond = code.isin(*codes)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.when(trimmed.isNull() | (trimmed == ""), NOT_AVAILABLE).otherwise(trimmed)


def category_id_of(prd_key) -> Column:
    """Characters 1-5 of the raw product key, with '-' turned into '_'."""
    return F.replace(F.substring(col_of(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(prd_key) -> Column:
    """The raw product key from its seventh character to the end."""
    return F.substr(col_of(prd_key), F.lit(7))


def default_missing(c, value=0) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def to_day(c) -> Column:
    """Drops the time of day."""
    return col_of(c).cast("date")


def is_impossible_date(c) -> Column:
    """An integer other than 0 whose decimal text has 8 characters and is no yyyymmdd day; a strict conversion would stop at it."""
    c = col_of(c)
    return F.coalesce((F.length(c.cast("string")) == 8) & (c != 0) & parse_int_date(c).isNull(), F.lit(False))


def parse_int_date(c) -> Column:
    """A yyyymmdd integer as a date; NULL for 0, another length or an impossible day.

    Pure integer arithmetic: an 8-digit positive value splits into year, month
    and day, and the day must not pass the month's last day.
    """
    c = col_of(c)
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    first = F.make_date(year, month, F.lit(1))
    in_range = (c >= 10000000) & (c <= 99999999) & month.between(1, 12)
    return F.when(in_range & (day >= 1) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def repaired_sales(sales, qty, price) -> Column:
    """Quantity times |price| when the raw amount is missing, not positive or inconsistent.

    NULL where that product is too large for the column.
    """
    return exact_sales(sales, qty, price).try_cast("int")


def exact_sales(sales, qty, price) -> Column:
    """The repaired amount before it has to fit its column."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    recomputed = q.cast("long") * F.abs(p.cast("long"))
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != recomputed))
    return F.when(bad, recomputed).otherwise(s.cast("long"))


def repaired_price(sales, qty, price) -> Column:
    """Raw sales over quantity, truncated toward zero, when the raw price is missing or not positive.

    NULL where that quotient is too large for the column.
    """
    return exact_price(sales, qty, price).try_cast("int")


def exact_price(sales, qty, price) -> Column:
    """The repaired price before it has to fit its column."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    return F.when(p.isNull() | (p <= 0), _truncated_quotient(s.cast("long"), q)).otherwise(p.cast("long"))


def _truncated_quotient(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero; NULL when the denominator is 0 or NULL."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def strip_prefix(c, prefix: str = "NAS") -> Column:
    """Removes one leading `prefix`, compared in any letter case."""
    c = col_of(c)
    return F.when(F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separator(c, sep: str = "-") -> Column:
    return F.replace(col_of(c), F.lit(sep), F.lit(""))


def null_after(c, as_of: Column) -> Column:
    """NULL when later than `as_of`; very old values stay."""
    c = col_of(c)
    return F.when(c <= as_of, c)


def resolve_gender(master, fallback) -> Column:
    """The CRM gender wins unless it is n/a or NULL; then the ERP gender; then n/a."""
    return F.coalesce(F.nullif(col_of(master), F.lit(NOT_AVAILABLE)), col_of(fallback), F.lit(NOT_AVAILABLE))


def as_of_literal(as_of: str) -> Column:
    """The load time as a zone-free timestamp, so no session time zone shifts it."""
    return F.lit(as_of).cast("timestamp_ntz")
