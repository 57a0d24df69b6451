"""Licence-plate text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters a plate reader confuses with digits, and the digits they become
# when a read is mostly digits: O -> 0, I -> 1, L -> 1.
MISREAD_LETTERS = "OIL"
MISREAD_DIGITS = "011"


def normalize_plate(text: Column | str) -> Column:
    """Upper-case with full Unicode case mapping ('ß' -> 'SS'), keep only
    ASCII A-Z and 0-9, and when digits are strictly more than half of what is
    left, read O as 0 and I, L as 1. Null or empty text gives ''."""
    t = F.col(text) if isinstance(text, str) else text
    kept = F.regexp_replace(F.upper(t), "[^A-Z0-9]", "")
    digits = F.length(F.regexp_replace(kept, "[^0-9]", ""))
    fixed = F.when(
        digits * 2 > F.length(kept), F.translate(kept, MISREAD_LETTERS, MISREAD_DIGITS)
    ).otherwise(kept)
    return F.coalesce(fixed, F.lit(""))
