"""Raw dump lines kept as rows: ``(line_id, dump, file, line_no, line)``.

Some deliveries keep dump files as a table of text lines.  This module
parses such lines with column expressions, so every line is handled in the
task that reads it and no file is ever re-assembled on one machine:

* line 0 of every file is its header and gives no row;
* a trailing carriage return is not data, and lines that are then empty
  give no row;
* fields split on tabs bind by position: missing fields are NULL, extra
  ones ignored, an empty field is NULL and ``\\N`` stays text;
* a numeric field holds its value only when it is a plain decimal (or, for
  integer columns, a plain integer); anything else (``n/a``, ``7,5``,
  ``12x``, ``\\N``) is NULL and the row is kept.

``validate_lines`` reports the lines that do not fit their file's schema,
so they can be quarantined apart from the parsed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.idlist import MISSING
from reelrank.schemas import FILE_SCHEMAS

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def _text() -> Column:
    return F.regexp_replace(F.col("line"), r"\r\z", "")


def typed_field(field: Column, data_type: T.DataType) -> Column:
    """A text field's value: a number only if it is plainly written, else NULL."""
    if isinstance(data_type, T.StringType):
        return field
    pattern = PLAIN_INTEGER if isinstance(data_type, _INTEGRAL) else PLAIN_DECIMAL
    return F.when(field.rlike(pattern), field.try_cast(data_type))


def data_lines(lines: DataFrame, file: str | None = None) -> DataFrame:
    """Lines that carry a row: not a header, not empty once ``\\r`` is cut."""
    rows = lines if file is None else lines.where(F.col("file") == file)
    return rows.where(F.col("line_no") > 0).withColumn("__text", _text()).where(F.col("__text") != "")


def parse_lines(lines: DataFrame, file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one file kind (``ratings``, ``titles``, ``crew``,
    ``principals`` or ``names``) under its declared schema.

    Columns named in ``keep`` (for example ``dump``) lead the result.
    """
    schema = FILE_SCHEMAS[file]
    fields = F.split(F.col("__text"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.nullif(F.get(fields, i), F.lit(""))
        cols.append(typed_field(raw, f.dataType).cast(f.dataType).alias(f.name))
    return data_lines(lines, file).select(*keep, *cols)


# Numeric fields checked per file, as (position, integer?) pairs.
NUMERIC_FIELDS = {
    "ratings": ((1, False), (2, True)),
    "principals": ((1, True),),
}


NO_ID = "no_id"  # the reason for a line whose first field is empty


def check_lines(lines: DataFrame) -> DataFrame:
    """The data lines with ``reasons``, an array that is empty for lines that fit their file.

    Reasons: ``field_count`` (the tab-separated count differs from the
    schema), ``bad_number`` (a numeric field is not empty, not ``\\N`` and
    not a plain number), ``open_quote`` (a field starts with a double quote
    and does not end with one).
    """
    rows = data_lines(lines).withColumn("__f", F.split(F.col("__text"), "\t", -1))
    expected = F.create_map(*[x for k, s in FILE_SCHEMAS.items() for x in (F.lit(k), F.lit(len(s.fields)))])
    count_bad = F.size("__f") != expected[F.col("file")]

    checks = []
    for file, fields in NUMERIC_FIELDS.items():
        for pos, integral in fields:
            v = F.get(F.col("__f"), pos)
            pattern = PLAIN_INTEGER if integral else PLAIN_DECIMAL
            checks.append(
                (F.col("file") == file) & v.isNotNull() & (v != "") & (v != MISSING) & ~v.rlike(pattern)
            )
    number_bad = F.lit(False)
    for c in checks:
        number_bad = number_bad | c
    open_quote = F.exists("__f", lambda x: x.startswith('"') & ~x.endswith('"'))
    reasons = F.filter(
        F.array(
            F.when(count_bad, F.lit("field_count")),
            F.when(number_bad, F.lit("bad_number")),
            F.when(open_quote, F.lit("open_quote")),
        ),
        lambda r: r.isNotNull(),
    )
    return rows.select(*lines.columns, reasons.alias("reasons"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row per (data line, reason of ``check_lines``); lines with no reason are absent."""
    return check_lines(lines).select("line_id", "dump", "file", "line_no", F.explode("reasons").alias("reason"))


def check_updates(lines: DataFrame) -> DataFrame:
    """``check_lines`` for lines that update a table by id: an empty first field is ``no_id``."""
    empty = _text().startswith("\t")
    reasons = F.when(empty, F.array_append("reasons", F.lit(NO_ID))).otherwise(F.col("reasons"))
    return check_lines(lines).withColumn("reasons", reasons)


def quarantine_counts(rejected: DataFrame) -> DataFrame:
    """Rejected lines per file and reason."""
    return rejected.groupBy("file", "reason").agg(F.count(F.lit(1)).alias("lines"))
