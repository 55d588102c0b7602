"""Who is credited on the ranked movies, and how often.

Credits count rows, not titles: a person listed twice in one crew list, or
billed twice on one title, is credited twice.  Three roles are counted:

* ``principal`` -- one per principals row of a ranked title, whatever its
  category; a NULL person id never counts;
* ``director`` and ``writer`` -- one per token of the title's crew lists,
  split by ``reelrank.functions.idlist.id_list``.

Every ranked *row* contributes, so a title id that occurs twice in the
ranking credits its people twice.  The ranked rows are first reduced to
``(titleId, weight)`` so the joins with crew and principals see unique keys;
those joins go through ``reelrank.operators.skew.join_unique_side``, so a
title holding a large share of the billings is joined in place rather than
in one task.  All roles then meet in one ``groupBy`` whose partial
aggregation absorbs the most prolific ids before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelrank.functions.idlist import id_list
from reelrank.operators.numbering import expand_copies
from reelrank.operators.skew import join_unique_side
from reelrank.operators.unions import union_by_key
from reelrank.workspace import stored

ROLES = ("director", "writer", "principal")
ROLE_COLUMNS = {
    "director": "directorCredits",
    "writer": "writerCredits",
    "principal": "principalCredits",
}
COUNT_COLUMNS = ("totalCredits", "directorCredits", "writerCredits", "principalCredits")


def ranked_title_weights(ranked: DataFrame) -> DataFrame:
    """``(titleId, weight)``: how many ranked rows carry each title id."""
    return ranked.groupBy("titleId").agg(F.count(F.lit(1)).alias("weight"))


def ids_in(rows: DataFrame, column: str) -> Column:
    """The person ids of a list column: an array as it is, text split by ``id_list``; never NULL."""
    if isinstance(rows.schema[column].dataType, ArrayType):
        return F.coalesce(F.col(column), F.array().cast("array<string>"))
    return id_list(column)


def count_people(rows: DataFrame, name: str) -> DataFrame:
    """``(personId, name)``: how many ``rows`` hold each person id; a NULL id counts 0."""
    return rows.groupBy("personId").agg(F.count("personId").alias(name))


def listed_credits(
    ranked: DataFrame, lists: DataFrame, column: str, name: str, *, ranked_bound: int | None = None
) -> DataFrame:
    """``(personId, name)``: credits on the ranked rows from one list column of ``lists``.

    ``lists`` has a ``titleId`` and ``column``, an array of person ids or a
    comma-separated text.  Only that column is read and exploded.
    """
    weights = ranked_title_weights(ranked)
    joined = _join_titles(lists.select("titleId", column), weights, ranked_bound)
    people = joined.select("weight", F.explode(ids_in(lists, column)).alias("personId"))
    return people.where("personId IS NOT NULL").groupBy("personId").agg(F.sum("weight").alias(name))


def count_listed(lists: DataFrame, column: str, name: str) -> DataFrame:
    """``(personId, name)``: how often each person id stands in one list column, an array or text."""
    return count_people(lists.select(F.explode(ids_in(lists, column)).alias("personId")).where("personId IS NOT NULL"), name)


def catalogue_credits(crew: DataFrame, principals: DataFrame) -> DataFrame:
    """``(personId, directed, written, billed)`` over all titles, ranked or not.

    ``crew`` may hold its lists as arrays or as text.  Each count is complete
    before they meet, so a person reaches the last step as three rows at most.
    """
    counts = [
        count_listed(crew, "directorIds", "directed"),
        count_listed(crew, "writerIds", "written"),
        count_people(principals.select(F.col("principalId").alias("personId")).where("personId IS NOT NULL"), "billed"),
    ]
    rows = union_by_key(union_by_key(counts[0], counts[1], "personId"), counts[2], "personId")
    totals = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("directed", "written", "billed")]
    return rows.groupBy("personId").agg(*totals)


def crew_person_rows(crew: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(titleId, role, personId)`` row per token of each crew list.

    Both lists are exploded in one pass over ``crew``: each is turned into
    role-tagged structs and the two arrays are concatenated.  Columns named
    in ``keep`` are carried along.
    """
    tagged = F.concat(
        F.transform(
            ids_in(crew, "directorIds"),
            lambda p: F.struct(F.lit("director").alias("role"), p.alias("personId")),
        ),
        F.transform(
            ids_in(crew, "writerIds"),
            lambda p: F.struct(F.lit("writer").alias("role"), p.alias("personId")),
        ),
    )
    return crew.select("titleId", *keep, F.explode(tagged).alias("c")).select(
        "titleId", "c.role", "c.personId", *keep
    )


BROADCAST_TITLES = 100_000  # most ranked titles sent whole to every task


def _join_titles(rows: DataFrame, weights: DataFrame, bound: int | None) -> DataFrame:
    """Join ``rows`` with the ranked-title weights on ``titleId``.

    ``bound`` is a proven upper limit on the number of ranked rows (the
    top-n cut): under ``BROADCAST_TITLES`` the weights are broadcast, so the
    join happens in place whatever the keys; otherwise it is skew-safe.
    """
    if bound is not None and bound <= BROADCAST_TITLES:
        return rows.join(F.broadcast(weights), "titleId")
    return join_unique_side(rows, weights, "titleId")


def _billed_rows(weights: DataFrame, principals: DataFrame, bound: int | None = None) -> DataFrame:
    billed = _join_titles(principals.select("titleId", "principalId"), weights, bound)
    return billed.select(
        F.col("principalId").alias("personId"), F.lit("principal").alias("role"), "weight"
    )


def _listed_rows(weights: DataFrame, crew: DataFrame, bound: int | None = None) -> DataFrame:
    lists = _join_titles(crew.select("titleId", "directorIds", "writerIds"), weights, bound)
    return crew_person_rows(lists, keep=("weight",)).select("personId", "role", "weight")


def billed_pairs(ranked: DataFrame, principals: DataFrame) -> DataFrame:
    """``(titleId, personId)`` for every ranked row and principals row of its title.

    The same rows as joining the ranked rows with principals directly; the
    join runs on ``(titleId, weight)`` and each pair is repeated ``weight``
    times afterwards, so a hot title is never joined in one task.
    """
    weights = ranked_title_weights(ranked)
    billed = join_unique_side(principals.select("titleId", "principalId"), weights, "titleId")
    pairs = billed.select("titleId", F.col("principalId").alias("personId"), "weight")
    return expand_copies(pairs, "weight", "__copy").select("titleId", "personId")


def listed_lists(ranked: DataFrame, crew: DataFrame) -> DataFrame:
    """``(titleId, directorIds, writerIds)`` for every ranked row, lists unsplit."""
    lists = join_unique_side(
        crew.select("titleId", "directorIds", "writerIds"), ranked_title_weights(ranked), "titleId"
    )
    return expand_copies(lists, "weight", "__copy").select("titleId", "directorIds", "writerIds")


def credit_rows(
    ranked: DataFrame, crew: DataFrame, principals: DataFrame, *, ranked_bound: int | None = None
) -> DataFrame:
    """``(personId, role, weight)`` for every credit on a ranked row.

    The crew lists are exploded after the join, so only ranked titles are
    split.  NULL principal ids are kept (with their weight) so that
    per-role counts can show them as a zero group.  With ``ranked_bound``
    (a proven limit on the ranked rows, such as a top-n cut) at most
    ``BROADCAST_TITLES``, the ranked titles are broadcast instead of joined
    by the skew-safe join.
    """
    weights = ranked_title_weights(ranked)
    return _listed_rows(weights, crew, ranked_bound).unionByName(
        _billed_rows(weights, principals, ranked_bound)
    )


def _count(role: str) -> Column:
    hit = (F.col("role") == role) & F.col("personId").isNotNull()
    return F.sum(F.when(hit, F.col("weight")).otherwise(F.lit(0))).cast("long")


def role_credits(
    ranked: DataFrame, crew: DataFrame, principals: DataFrame, role: str
) -> DataFrame:
    """Per person id, the credits of one role: ``(personId, <role>Credits)``.

    Ids are compared exactly and not looked up.  A NULL principal id forms
    one group with count 0 (grouped, never counted).
    """
    if role != "principal":
        return listed_credits(ranked, crew, f"{role}Ids", ROLE_COLUMNS[role])
    rows = _billed_rows(ranked_title_weights(ranked), principals)
    return rows.groupBy("personId").agg(_count(role).alias(ROLE_COLUMNS[role]))


def count_credits(rows: DataFrame) -> DataFrame:
    """Fold ``(personId, role, weight)`` rows into one row per person id.

    Missing roles are 0 and ``totalCredits`` is their sum.  Only ids with at
    least one credit are kept, so NULL ids disappear.
    """
    counts = rows.where(F.col("personId").isNotNull()).groupBy("personId").agg(
        *[_count(r).alias(ROLE_COLUMNS[r]) for r in ROLES]
    )
    total = F.col("directorCredits") + F.col("writerCredits") + F.col("principalCredits")
    return counts.select("personId", total.alias("totalCredits"), *[ROLE_COLUMNS[r] for r in ROLES])


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Merge per-role count tables ``(personId, <role>Credits)`` by full outer joins.

    For callers that already hold per-role counts: a person with any one
    role is kept, missing roles become 0 and ``totalCredits`` is their sum.
    NULL ids (never credited) are left out.
    """
    merged = counts[0]
    for other in counts[1:]:
        merged = merged.join(other, "personId", "full")
    present = {c for df in counts for c in df.columns}
    roles = [
        (F.coalesce(F.col(c), F.lit(0)) if c in present else F.lit(0)).cast("long").alias(c)
        for c in COUNT_COLUMNS[1:]
    ]
    filled = merged.where(F.col("personId").isNotNull()).select("personId", *roles)
    total = F.col("directorCredits") + F.col("writerCredits") + F.col("principalCredits")
    return filled.select("personId", total.alias("totalCredits"), *COUNT_COLUMNS[1:])


def person_credit_counts(
    ranked: DataFrame, crew: DataFrame, principals: DataFrame, *, ranked_bound: int | None = None
) -> DataFrame:
    """Per person id: total, director, writer and principal credits.

    ``ranked_bound`` is an upper limit on the ranked rows known from the
    plan (a top-n cut); see ``credit_rows``.
    """
    return count_credits(credit_rows(ranked, crew, principals, ranked_bound=ranked_bound))


def name_counts(counts: DataFrame, people: DataFrame) -> DataFrame:
    """Attach ``name`` (primaryName) by person id; ids without a people row drop.

    Repeated people rows repeat the person's row, as an inner join does.
    """
    names = people.select("personId", F.col("primaryName").alias("name"))
    return names.join(counts, "personId").select(*counts.columns, "name")


def leaderboard_order() -> list[Column]:
    """Total descending, name ascending with NULL first, then person id."""
    return [
        F.col("totalCredits").desc(),
        F.col("name").asc_nulls_first(),
        F.col("personId").asc_nulls_first(),
    ]


def credit_leaderboard(
    ranked: DataFrame,
    crew: DataFrame,
    principals: DataFrame,
    people: DataFrame,
    *,
    ranked_bound: int | None = None,
) -> DataFrame:
    """The credits report: one row per named person with a credit, sorted.

    Repeated people rows repeat a person's row.  They are collapsed into a
    copy count before the global sort and expanded after it (in place, so the
    order holds), so no group of copies is sorted by one task.
    ``ranked_bound`` is an upper limit on the ranked rows known from the plan
    (a top-n cut).  The people of so few films are counted once, stored, and
    broadcast if they are as few, so the people table isn't shuffled for them.
    """
    counts = person_credit_counts(ranked, crew, principals, ranked_bound=ranked_bound)
    if ranked_bound is not None and ranked_bound <= BROADCAST_TITLES:
        counts = stored(counts, "credited-people")
        if counts.count() <= BROADCAST_TITLES:
            counts = F.broadcast(counts)
    named = name_counts(counts, people).groupBy("personId", "name", *COUNT_COLUMNS).agg(F.count("*").alias("__copies"))
    ordered = named.orderBy(*leaderboard_order()).select("name", *COUNT_COLUMNS, "__copies")
    return expand_copies(ordered, "__copies", "__copy").select("name", *COUNT_COLUMNS)


def role_leaderboards(named: DataFrame, top: int = 20) -> DataFrame:
    """For each role, the ``top`` named people with most credits of it.

    ``named`` holds person counts with names.  Each role is a distributed
    top-k (``orderBy().limit()``), so the final numbering window sees at
    most ``3 * top`` rows.
    """
    parts = []
    for role in ROLES:
        col = ROLE_COLUMNS[role]
        order = [F.col(col).desc(), F.col("name").asc_nulls_first(), F.col("personId").asc_nulls_first()]
        best = (
            named.where(F.col(col) > 0)
            .orderBy(*order)
            .limit(top)
            .select(
                F.lit(role).alias("role"),
                "name",
                F.col(col).alias("credits"),
                "totalCredits",
                "personId",
            )
        )
        parts.append(best)
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("role").orderBy(
        F.col("credits").desc(), F.col("name").asc_nulls_first(), F.col("personId").asc_nulls_first()
    )
    return both.select(
        "role",
        F.row_number().over(w).cast("int").alias("position"),
        "name",
        "credits",
        "totalCredits",
    )


def orphan_credit_ids(counts: DataFrame, people: DataFrame) -> DataFrame:
    """Credited person ids that match no people row (dropped by the report).

    People ids are made distinct first (a partial aggregate), so an id
    repeated over many people rows reaches the anti-join once.
    """
    return counts.join(people.select("personId").distinct(), "personId", "left_anti")


def count_by_person(principals: DataFrame) -> DataFrame:
    """Billed credits per principal id over the whole principals table.

    A NULL id is one group with count 0.  The catch-all id is pre-summed in
    every map task by the partial aggregate, so it never lands whole in one
    task.
    """
    return count_people(principals.select(F.col("principalId").alias("personId")), "credits")


def double_counted_credits(ranked: DataFrame, crew: DataFrame, principals: DataFrame) -> DataFrame:
    """(title, person) pairs credited both in the crew lists and as principal.

    ``crew_role`` says which lists hold the person: director, writer or both.
    """
    titles = ranked.select("titleId").distinct()
    lists = join_unique_side(crew.select("titleId", "directorIds", "writerIds"), titles, "titleId")
    crew_side = (
        crew_person_rows(lists)
        .groupBy("titleId", "personId")
        .agg(
            F.max(F.col("role") == "director").alias("d"),
            F.max(F.col("role") == "writer").alias("w"),
        )
    )
    billed = (
        join_unique_side(principals.select("titleId", "principalId"), titles, "titleId")
        .where(F.col("principalId").isNotNull())
        .select("titleId", F.col("principalId").alias("personId"))
        .distinct()
    )
    role = F.when(F.col("d") & F.col("w"), "both").when(F.col("d"), "director").otherwise("writer")
    return crew_side.join(billed, ["titleId", "personId"]).select("titleId", "personId", role.alias("crew_role"))
