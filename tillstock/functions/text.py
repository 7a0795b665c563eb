"""Text clean-up for XML-name escaped enums and text flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML-name escapes found in enum text and what they stand for.
XML_ESCAPES: tuple[tuple[str, str], ...] = (("_x0020_", " "), ("_x002E_", "."))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_spaces(col) -> Column:
    """Replace every '_x0020_' with one space and change nothing else."""
    return F.replace(_c(col), F.lit("_x0020_"), F.lit(" "))


def decode_escapes(col) -> Column:
    """Replace each XML-name escape with its character; nothing else changes."""
    out = _c(col)
    for escaped, plain in XML_ESCAPES:
        out = F.replace(out, F.lit(escaped), F.lit(plain))
    return out


def decode_flag(col, true_label: str, false_label: str) -> Column:
    """'True' / 'False' text to a label; any other value, case included, is NULL."""
    c = _c(col)
    return F.when(c == "True", F.lit(true_label)).when(c == "False", F.lit(false_label))
