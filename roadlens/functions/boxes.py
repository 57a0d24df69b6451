"""Bounding boxes: ``array<int>`` (x1, y1, x2, y2) and their text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed, comma-separated list of integers, e.g. "[12, 40, 300, 220]".
BOX_TEXT_SHAPE = r"\A\[\s*(-?\d+(\s*,\s*-?\d+)*)?\s*\]\z"


def parse_bbox(text: Column | str) -> Column:
    """Box text to ``array<int>`` in written order and length; null unless
    the text is a bracketed, comma-separated list of integers."""
    t = F.col(text) if isinstance(text, str) else text
    numbers = F.regexp_extract_all(t, F.lit(r"-?\d+"), F.lit(0))
    return F.when(t.rlike(BOX_TEXT_SHAPE), F.transform(numbers, lambda n: n.try_cast("int")))


def format_bbox(box: Column | str) -> Column:
    """``[x1, y1, x2, y2]``: the integers joined by a comma and one space."""
    b = F.col(box) if isinstance(box, str) else box
    return F.concat(F.lit("["), F.array_join(b.cast("array<string>"), ", "), F.lit("]"))
