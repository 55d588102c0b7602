"""Text of a value as a console table shows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_WIDTH = 20  # the console view's default cell width


def cell_text(col: Column | str, width: int = CELL_WIDTH) -> Column:
    """The console text of a value: ``'null'`` for NULL, cut to ``width``.

    A cell longer than ``width`` code points keeps its first ``width - 3``
    and ends in ``'...'``.  Numbers use Spark's cast to string, which writes
    doubles in shortest round-trip form (``4.0``, ``3.9866666666666664``);
    small ones are written out too (``0.0005``).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    small = F.typeof(c).isin("double", "float") & text.contains("E-")
    plain = F.rtrim(text.try_cast("decimal(38,36)").cast("string"), F.lit("0"))
    text = F.coalesce(F.when(small, plain), text, F.lit("null"))
    keep = width - 3 if width >= 4 else width
    tail = "..." if width >= 4 else ""
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, keep), F.lit(tail))
    ).otherwise(text)
