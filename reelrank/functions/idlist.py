"""Comma-separated person-id lists, as the crew dumps write them.

The rule matches how the lists were always split: ``NULL``, ``''`` and the
dump's missing-value marker ``\\N`` mean "nobody"; trailing commas are
dropped; every other token is kept exactly as written, so ``'a,,b'`` holds
the empty id ``''`` and ``'a, b'`` holds ``' b'``.  Repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "\\N"  # the two characters backslash, N



def _empty() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def id_list(col: Column | str) -> Column:
    """The list of ids in a comma-separated string column; never NULL."""
    c = _column(col)
    stripped = F.rtrim(c, F.lit(","))
    nobody = c.isNull() | (c == "") | (c == MISSING) | (stripped == "")
    return F.when(nobody, _empty()).otherwise(F.split(stripped, ",", -1))


def list_flags(col: Column | str) -> Column:
    """A struct of the ways a written list can trip a plain comma split.

    ``trailing_comma``: ends with a comma.  ``empty_token``: two adjacent
    commas or a leading comma.  ``repeated_id``: some non-empty token occurs
    twice once trailing commas are removed.  ``blank``: contains white space.
    """
    c = _column(col)
    tokens = F.filter(F.split(F.rtrim(c, F.lit(",")), ",", -1), lambda t: t != "")
    return F.struct(
        c.endswith(",").alias("trailing_comma"),
        (c.contains(",,") | c.startswith(",")).alias("empty_token"),
        (F.size(F.array_distinct(tokens)) < F.size(tokens)).alias("repeated_id"),
        c.rlike(r"[\s\p{Z}]").alias("blank"),
    )
