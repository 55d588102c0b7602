"""Tab-separated dump files read with a declared schema.

Fields bind by position; the header line is skipped whatever its names; an
empty field is NULL; the missing-value marker ``\\N`` stays text in text
columns; a number that is not plainly written (``7,5``, ``1e1``, ``NaN``) is
NULL and the rest of the row is kept, as for raw dump lines.  Spark's line reader already treats ``\\r\\n`` as one line end and
skips empty lines.  A missing path raises Spark's ``PATH_NOT_FOUND`` error,
which names the path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelrank import schemas
from reelrank.schemas import Tables
from reelrank.sources.dumps import typed_field


def read_tsv(
    spark: SparkSession, path: str | list[str], schema: StructType, raw_dump: bool = False
) -> DataFrame:
    """Read one or more TSV files (or folders of them) under ``schema``.

    Folders are searched recursively and their names never become columns,
    so a dump delivered as many part files reads like one file.

    ``raw_dump=True`` reads unquoted dumps: quote characters are plain text
    and ``\\N`` becomes NULL.
    """
    text = StructType([type(f)(f.name, StringType()) for f in schema.fields])
    reader = (
        spark.read.schema(text)
        .option("sep", "\t")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
    )
    if raw_dump:
        reader = reader.option("quote", "").option("nullValue", "\\N")
    rows = reader.csv(path)
    return rows.select(*[typed_field(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class TablePaths:
    """Where the five dump files (or folders of part files) are."""

    ratings: str | list[str]
    titles: str | list[str]
    crew: str | list[str]
    principals: str | list[str]
    names: str | list[str]


def load_tables(spark: SparkSession, paths: TablePaths, raw_dump: bool = False) -> Tables:
    """Declare the five scans, each under its own schema."""
    return Tables(
        ratings=read_tsv(spark, paths.ratings, schemas.RATINGS, raw_dump),
        titles=read_tsv(spark, paths.titles, schemas.TITLES, raw_dump),
        crew=read_tsv(spark, paths.crew, schemas.CREW, raw_dump),
        principals=read_tsv(spark, paths.principals, schemas.PRINCIPALS, raw_dump),
        people=read_tsv(spark, paths.names, schemas.PEOPLE, raw_dump),
    )
