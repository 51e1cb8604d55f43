"""Text formatting for reports and documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """'first last' with one space; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


def format_address(street1: Column, street2: Column, city: Column, state: Column, zip_code: Column) -> Column:
    """'street1,street2,city,state-zip'; a missing second street line reads 'N/A'."""
    return F.concat(street1, F.lit(","), F.coalesce(street2, F.lit("N/A")), F.lit(","),
                    city, F.lit(","), state, F.lit("-"), zip_code)


def fold_key(text: Column) -> Column:
    """Comparison key that ignores letter case and trailing spaces but keeps accents."""
    return F.lower(F.rtrim(text))
