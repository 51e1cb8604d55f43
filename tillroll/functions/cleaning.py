"""Built-in column expressions that clean raw feed values.

All of them stay inside Spark's code-generated expressions; none is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import schemas

# Price text once '$' and ',' are removed and outer white space trimmed:
# an optional sign, at most four integer digits and at most two fraction digits.
PRICE_FORM = r"^[+-]?([0-9]{1,4}(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
# A zip is one to five ASCII digits after trimming.
ZIP_FORM = r"^[0-9]{1,5}$"
# A birth date is month/day/year with one- or two-digit month and day and a four-digit year.
US_DATE_FORM = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Outer white space as the feeds use it: blanks, tabs and line breaks.
WHITE_EDGES = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, WHITE_EDGES, "")


def price_text_core(text: Column) -> Column:
    """The price text with every '$' and ',' removed and outer white space trimmed."""
    return _strip(F.translate(text, "$,", ""))


def clean_currency(text: Column) -> Column:
    """Parse price text such as '$1,279.99' into decimal(6,2); unreadable text gives null."""
    core = price_text_core(text)
    return F.when(core.rlike(PRICE_FORM), core.try_cast(schemas.PRICE))


def bad_price(text: Column) -> Column:
    """True when price text is present, not empty after cleaning, and not a readable price."""
    core = price_text_core(text)
    return F.coalesce(text.isNotNull() & (core != "") & ~core.rlike(PRICE_FORM), F.lit(False))


def clean_us_date(text: Column) -> Column:
    """Read month/day/year text as a real calendar date; anything else is null."""
    return F.when(text.rlike(US_DATE_FORM), F.try_to_date(text, "M/d/yyyy"))


def bad_us_date(text: Column) -> Column:
    """True when a birth date is given but is not a real month/day/year date.

    Empty text and the all-zero date mean "unknown" and are not violations.
    """
    return F.coalesce(text.isNotNull() & (text != "") & (text != "00/00/0000")
                      & clean_us_date(text).isNull(), F.lit(False))


def pad_zip(text: Column) -> Column:
    """Zero-fill a zip of one to five digits to five characters; anything else is null."""
    core = _strip(text)
    return F.when(core.rlike(ZIP_FORM), F.lpad(core, 5, "0"))


def bad_zip(text: Column) -> Column:
    return F.coalesce(text.isNotNull() & pad_zip(text).isNull(), F.lit(False))


def blank_to_null(text: Column) -> Column:
    """Empty or all-white-space text becomes null."""
    return F.when(~text.rlike(r"^\s*$"), text)


def too_long(text: Column, limit: int) -> Column:
    """True when text has more Unicode characters than its declared length."""
    return F.coalesce(F.char_length(text) > F.lit(limit), F.lit(False))
