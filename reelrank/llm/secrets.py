"""Secrets in texts, with false positives removed by a random forest.

A pattern finds strings that could be keys, tokens or passwords.  A forest trained on
labelled findings then tells secrets from checksums, file names, numbers and
the like, by the string itself and by what stands around it.  Everything runs
as column expressions and Spark's own forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AROUND = 48  # characters before and after a candidate that are looked at

# Names that secrets go by, and names of long strings that are none.
SECRET_NAMES = "api auth bearer credential key passwd password private pwd secret token"
HARMLESS_NAMES = "account blob build card checksum commit digest etag hash id image invoice md5 order phone rev sha sha1 sha256 uuid version"

# Any value that a secret's name and an assignment stand before: all between
# quotes, or up to a white space without the punctuation that follows it.
_ASSIGNED = (
    r"(?<=[:=>\s\"'`])(?<=[:=>][ \t]{0,16}\\?[\"'`]?)"  # quick to fail in plain text
    rf"(?<=(?i:{SECRET_NAMES.replace(' ', '|')})[A-Za-z0-9_-]{{0,32}}[\\\"'`\])]{{0,3}}[ \t]{{0,16}}[:=]{{1,2}}>?[ \t]{{0,16}}\\?[\"'`]?)"
    r"(?!(?i:basic|bearer)\s)(?:"
    + "|".join(rf"(?<={q})[^{q}\r\n]*[^{q}\\\r\n](?=\\?{q})" for q in "\"'`")
    + r"|[^\s\"'`\\:=>&][^\s\"'`&]*(?<![.,;:)\]}>]))"
)
# Sixteen or more characters of keys and tokens anywhere.  An equals sign ends
# a name or pads the end of a value.
_LONG = r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*+[A-Za-z0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![=\"'`]?[A-Za-z0-9+/_-]))?"
CANDIDATE = f"{_ASSIGNED}|{_LONG}"

# Frequent letter groups of English words, which random strings seldom hold.
LETTER_GROUPS = "able ample and at com con ed ent er es est for http in ing ion is ment name on or page per pro re st test th the ti user ver ww".split()
DICTIONARY_WORDS = 5000

MEASURES = (
    "length", "digits", "upper", "hex", "transitions", "distinct", "letter_groups", "dictionary",
    "path", "file", "quoted", "assigned", "named_secret", "named_harmless",
)


def candidates(docs: DataFrame, *kept: str) -> DataFrame:
    """``(doc_id, number, before, value, after)``: every candidate of every whole text, from number 0.

    The columns ``kept`` of ``docs`` come along, such as labels.
    """
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split("text", CANDIDATE).alias("between"),
        *kept,
    ).where(F.size("values") > 0)
    rows = found.select("doc_id", "between", "values", *kept, F.posexplode("values").alias("number", "value"))
    # A long name is a candidate too, and still stands before its value.
    earlier = [F.coalesce(F.get(c, F.col("number") - 1), F.lit("")) for c in ("between", "values")]
    return rows.select(
        "doc_id",
        "number",
        F.right(F.concat(*earlier, F.get("between", F.col("number"))), F.lit(AROUND)).alias("before"),
        "value",
        F.left(F.get("between", F.col("number") + 1), F.lit(AROUND)).alias("after"),
        *kept,
    )


def _count(column: str | Column, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern)).cast("double")


def _any_word(column: Column, words: str) -> Column:
    """Whether the last words of ``column`` name one of ``words``, as in ``api_key`` or ``apiKey``."""
    return column.rlike(rf"(?i)(?:^|[^a-z]|(?-i:(?<=[a-z])(?=[A-Z])))(?:{words.replace(' ', '|')})(?:[^a-z]+[a-z]*)?[^a-z]*$").cast("double")


def common_words(docs: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """The dictionary: the ``limit`` words of three or more letters that stand most often in the texts.

    All words of all texts are counted; only the dictionary comes to the driver.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    return [r["word"] for r in counts.orderBy(F.col("n").desc(), "word").limit(limit).collect()]


def measured(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the columns ``MEASURES``, from ``before``, ``value`` and ``after``."""
    value, n = F.col("value"), F.length("value")
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    rest = F.regexp_replace(F.lower(value), "|".join(sorted(LETTER_GROUPS, key=len, reverse=True)), "")
    words = F.regexp_extract_all(value, F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), F.lit(0))  # of ``userName``, two
    known = F.filter(words, lambda w: F.lower(w).isin(dictionary))
    return findings.withColumns(
        {
            "length": n.cast("double"),
            "digits": _count(value, "[0-9]") / n,
            "upper": _count(value, "[A-Z]") / n,
            "hex": _count(value, "[0-9a-fA-F]") / n,
            "transitions": _count(value, "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]") / n,
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / n,
            "letter_groups": 1 - F.length(rest) / n,
            "dictionary": F.length(F.array_join(known, "")) / n,
            "path": (value.contains("/") | before.rlike(r"[/\\.]$")).cast("double"),
            "file": after.rlike(r"^\.[a-z]{1,5}\b").cast("double"),
            "quoted": before.rlike("[\"'`]$").cast("double"),
            "assigned": before.rlike("[=:]\\s*[\"'`]?$").cast("double"),
            "named_secret": _any_word(before, SECRET_NAMES),
            "named_harmless": _any_word(before, HARMLESS_NAMES),
        }
    )


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest (None without any findings) and the dictionary it knows."""

    forest: PipelineModel | None
    dictionary: list[str]


def fit_secret_filter(
    findings: DataFrame, dictionary: list[str], *, trees: int = 20, depth: int = 6, seed: int = 42
) -> SecretFilter:
    """Train the forest on ``(before, value, after, label)``, label 1 for a secret.

    ``dictionary`` comes from ``common_words``.  Rows without a value or label
    take no part; a repeated row counts each time.  Without any finding every candidate passes for a secret.
    """
    usable = measured(findings.where(F.col("value").isNotNull() & F.col("label").isNotNull()), dictionary)
    if usable.isEmpty():
        return SecretFilter(None, dictionary)
    forest = RandomForestClassifier(
        featuresCol="measures", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed
    )
    assembler = VectorAssembler(inputCols=list(MEASURES), outputCol="measures")
    fitted = Pipeline(stages=[assembler, forest]).fit(usable.withColumn("label", F.col("label").cast("double")))
    return SecretFilter(fitted, dictionary)


def judged(findings: DataFrame, secret_filter: SecretFilter) -> DataFrame:
    """``findings`` with ``score``, the forest's probability that the value is a secret."""
    if secret_filter.forest is None:
        return findings.withColumn("score", F.lit(1.0))
    scored = secret_filter.forest.transform(measured(findings, secret_filter.dictionary))
    return scored.select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def scan_secrets(docs: DataFrame, secret_filter: SecretFilter) -> DataFrame:
    """``(doc_id, number, masked, value_sha256, score, secret)`` for every candidate.

    ``number`` counts the candidates of a text, ``score`` is the forest's
    probability that it is a secret, and ``secret`` says whether that is at
    least one half.  The value itself isn't returned; ``masked`` shows at most
    a quarter of it.  NULL and empty texts have no candidates; repeated rows
    each give theirs; an empty table gives an empty result.
    """
    return judged(candidates(docs), secret_filter).select(
        "doc_id",
        "number",
        F.concat(F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))), F.lit("..."), F.length("value").cast("string")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= 0.5).alias("secret"),
    )
