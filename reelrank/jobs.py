"""Ready-to-run jobs over a folder of catalogue tables stored as Parquet.

Each function takes a Spark session and a folder holding ``titles``,
``ratings``, ``crew``, ``principals``, ``people``, ``rating_updates`` and
``dump_lines`` as ``<name>.parquet``, and returns the job's result as a
lazy DataFrame.  Jobs that store tables write under a new folder inside
the session's checkpoint folder (see ``reelrank.workspace``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.idlist import id_list
from reelrank.operators import credits as cr
from reelrank.operators import collaboration, estimates, feed, history, overview, people, quality, records, similar, sketches
from reelrank.operators import ranking as rk
from reelrank.operators.numbering import number_rows
from reelrank.plans import job, refresh, tables
from reelrank.plans.reports import ranked_rows
from reelrank.schemas import Tables
from reelrank.sources import dumps
from reelrank.sources.parquet import load_catalogue, read_table
from reelrank.workspace import new_folder, stored

LOG = logging.getLogger(__name__)
TOP = 20  # the documented size of the top-movies report


def _tables(spark: SparkSession, folder: str):
    return load_catalogue(spark, folder)


def _qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_rows(_tables(spark, folder))


# -- ranking ---------------------------------------------------------------


def rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every (movie, rating) pair: the input of the ranking."""
    t = _tables(spark, folder)
    return rk.rated_titles(t.titles, t.ratings)


def mean_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The mean vote count over all rated movies."""
    t = _tables(spark, folder)
    return rk.mean_votes(rk.rated_titles(t.titles, t.ratings))


def weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The vote-weighted score of every rated movie, before threshold and rank."""
    t = _tables(spark, folder)
    return rk.weighted_scores(rk.rated_titles(t.titles, t.ratings))


def movie_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated movie with at least 50 votes, scored and ranked."""
    t = _tables(spark, folder)
    return rk.movie_ranking(t.titles, t.ratings)


def top20_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty rows of the movie ranking."""
    t = _tables(spark, folder)
    return rk.movie_ranking(t.titles, t.ratings, top_n=TOP)


def ranking_supplied_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The bare ratings table ranked against a mean of 60 votes."""
    return rk.rank_titles(read_table(spark, folder, "ratings"), mean=60.0)


def ranking_per_title_type(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking computed separately for every title type."""
    t = _tables(spark, folder)
    return rk.ranking_per_title_type(t.titles, t.ratings)


def ranking_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the ranking score."""
    return sketches.score_deciles(_qualifying(spark, folder))


# -- credits ---------------------------------------------------------------


def split_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """Both crew lists of every crew row as arrays of person ids."""
    crew = read_table(spark, folder, "crew")
    return crew.select(
        "titleId", id_list("directorIds").alias("directorList"), id_list("writerIds").alias("writerList")
    )


def crew_person_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One (title, role, person) row per crew-list token."""
    return cr.crew_person_rows(read_table(spark, folder, "crew"))


def director_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Director credits per person id on the ranked movies."""
    t = _tables(spark, folder)
    return cr.role_credits(ranked_rows(t), t.crew, t.principals, "director")


def writer_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Writer credits per person id on the ranked movies."""
    t = _tables(spark, folder)
    return cr.role_credits(ranked_rows(t), t.crew, t.principals, "writer")


def principal_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Principal credits per person id on the ranked movies."""
    t = _tables(spark, folder)
    return cr.role_credits(ranked_rows(t), t.crew, t.principals, "principal")


def count_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Billed credits per person over the whole principals table."""
    return cr.count_by_person(read_table(spark, folder, "principals"))


def person_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Role counts per person id on the ranked movies, before names."""
    t = _tables(spark, folder)
    return cr.person_credit_counts(ranked_rows(t), t.crew, t.principals)


def credit_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Credits of every named person on all ranked movies, highest first."""
    t = _tables(spark, folder)
    return cr.credit_leaderboard(ranked_rows(t), t.crew, t.principals, t.people)


def credit_leaderboard_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The credit leaderboard on the twenty top-ranked movies."""
    t = _tables(spark, folder)
    return cr.credit_leaderboard(
        ranked_rows(t, top_n=TOP), t.crew, t.principals, t.people, ranked_bound=TOP
    )


def role_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty named people with most credits of each role."""
    t = _tables(spark, folder)
    counts = cr.person_credit_counts(ranked_rows(t), t.crew, t.principals)
    return cr.role_leaderboards(cr.name_counts(counts, t.people), TOP)


def orphan_credit_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Credited person ids with no people row."""
    t = _tables(spark, folder)
    counts = cr.person_credit_counts(ranked_rows(t), t.crew, t.principals)
    return cr.orphan_credit_ids(counts, t.people)


def double_counted_credits(spark: SparkSession, folder: str) -> DataFrame:
    """People credited both in the crew lists and as principal of a ranked movie."""
    t = _tables(spark, folder)
    return cr.double_counted_credits(ranked_rows(t), t.crew, t.principals)


def heavy_credit_holders(spark: SparkSession, folder: str) -> DataFrame:
    """People billed on at least one percent of all principals rows."""
    return sketches.heavy_credit_holders(read_table(spark, folder, "principals"))


def credited_people_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct people credited on ranked movies."""
    t = _tables(spark, folder)
    return sketches.credited_people_estimate(ranked_rows(t), t.crew, t.principals)


def catalogue_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Directing, writing and billed credits of every person id over the whole catalogue."""
    lists = split_id_list(spark, folder).select(
        F.col("directorList").alias("directorIds"), F.col("writerList").alias("writerIds")
    )
    return cr.catalogue_credits(lists, read_table(spark, folder, "principals"))


# -- people and whom they work with ----------------------------------------


def people_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """How highly the films of each director, writer, actor and other person rank."""
    t = _tables(spark, folder)
    return people.people_ranking(_title_places(t), t.crew, t.principals, t.people)


def filmographies(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's ranked movies, best first, with all roles held on each."""
    t = _tables(spark, folder)
    return people.filmographies(rk.movie_ranking(t.titles, t.ratings), t.crew, t.principals, t.people)


def frequent_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of people who worked together on two or more ranked movies."""
    t = _tables(spark, folder)
    titles = _title_places(t)
    pairs = collaboration.frequent_collaborators(collaboration.film_people(titles, t.crew, t.principals, t.people))
    best = titles.select("place", F.col("titleId").alias("bestTitleId"))
    return pairs.join(best, "place").select("personA", "personB", "titles", "bestTitleId")


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How many shared movies lie between each person and the people of the top-ranked movie."""
    t = _tables(spark, folder)
    titles = _title_places(t)
    credits = collaboration.film_people(titles, t.crew, t.principals, t.people)
    return collaboration.collaboration_distance(credits, titles.agg(F.min("place").alias("place")))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each ranked movie, the ten others made by most nearly the same people."""
    t = _tables(spark, folder)
    titles = _title_places(t)
    found = similar.similar_titles(collaboration.film_people(titles, t.crew, t.principals, t.people))
    others = titles.select(F.col("place").alias("similar"), F.col("titleId").alias("similarTitleId"))
    return found.join(titles, "place").join(others, "similar").select(
        "titleId", "position", "similarTitleId", "shared", "similarity"
    )


def title_search_records(spark: SparkSession, folder: str) -> DataFrame:
    """One self-contained record per title with its names, people, characters and rating."""
    return records.title_search_records(_tables(spark, folder))


def _title_places(tables: Tables) -> DataFrame:
    return stored(people.title_places(ranked_rows(tables)), "title-places")


# -- building blocks of the two reports -----------------------------------


def filter_title_type(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose type is exactly 'movie' (all columns)."""
    titles = read_table(spark, folder, "titles")
    return titles.where(titles.titleType == rk.MOVIE)


def filter_min_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows with at least 50 votes."""
    ratings = read_table(spark, folder, "ratings")
    return ratings.where(ratings.numberOfVotes >= rk.MIN_VOTES)


def join_titles_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every titles row joined with every ratings row of the same title id."""
    t = _tables(spark, folder)
    return t.titles.join(t.ratings, "titleId")


def join_principals(spark: SparkSession, folder: str) -> DataFrame:
    """(titleId, personId) for every ranked row and principals row of its title."""
    t = _tables(spark, folder)
    return cr.billed_pairs(ranked_rows(t), t.principals)


def join_crew(spark: SparkSession, folder: str) -> DataFrame:
    """The crew lists of every ranked row, before they are split."""
    t = _tables(spark, folder)
    return cr.listed_lists(ranked_rows(t), t.crew)


def join_role_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The three per-role counts merged by full outer joins, zero-filled and totalled."""
    t = _tables(spark, folder)
    ranked = stored(ranked_rows(t).select("titleId"), "ranked-titles")
    return cr.merge_counts(
        *[cr.role_credits(ranked, t.crew, t.principals, role) for role in cr.ROLES]
    )


def join_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per-person counts with the person's name; ids without a people row drop."""
    t = _tables(spark, folder)
    counts = cr.person_credit_counts(ranked_rows(t), t.crew, t.principals)
    return cr.name_counts(counts, t.people).select("personId", "name", *cr.COUNT_COLUMNS)


def sort_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The credit leaderboard with its order as a ``position`` column (1..n)."""
    t = _tables(spark, folder)
    named = cr.name_counts(cr.person_credit_counts(ranked_rows(t), t.crew, t.principals), t.people)
    numbered = number_rows(
        named.select("personId", "name", *cr.COUNT_COLUMNS),
        cr.leaderboard_order(),
        ("totalCredits", "name", "personId"),
        name="position",
    )
    return numbered.select("position", "name", *cr.COUNT_COLUMNS)


def ranking_history(spark: SparkSession, folder: str) -> DataFrame:
    """The movie ranking as of the end of each feed day."""
    t = _tables(spark, folder)
    return history.ranking_history(t.titles, t.ratings, read_table(spark, folder, "rating_updates"))


def top20_spells(spark: SparkSession, folder: str) -> DataFrame:
    """How long each movie held a place in the top twenty while the feed ran."""
    t, updates = _tables(spark, folder), read_table(spark, folder, "rating_updates")
    return history.top_spells(history.scored_days(t.titles, t.ratings, updates), updates, TOP)


def genre_decade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked movies by genre and decade: how many, how well rated, and the best one."""
    t = _tables(spark, folder)
    rated = rk.rated_titles(t.titles, t.ratings, keep=("genres", "startYear"))
    return overview.genre_decade_report(rk.qualifying_titles(rated))


def rating_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The likely rating of every movie that has none; logs the error on movies kept out."""
    t = _tables(spark, folder)
    for row in estimates.estimate_errors(t.titles, t.ratings, t.crew).collect():
        LOG.info("error on %d movies kept out: %.3f; of the mean: %.3f", *row)
    return estimates.rating_estimates(t.titles, t.ratings, t.crew)


def rating_estimate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far estimated ratings are off on movies kept out, beside guessing the mean."""
    t = _tables(spark, folder)
    return estimates.estimate_errors(t.titles, t.ratings, t.crew)


# -- data quality ----------------------------------------------------------


def ranking_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Why each title that isn't in the ranking is missing from it."""
    t = _tables(spark, folder)
    return overview.ranking_exclusions(t.titles, t.ratings)


def crew_list_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Crew lists a plain comma split would misread."""
    return quality.crew_list_anomalies(read_table(spark, folder, "crew"))


def shared_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by more than one person id."""
    return quality.shared_names(read_table(spark, folder, "people"))


def movie_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of 'movie' that the exact filter leaves out."""
    t = _tables(spark, folder)
    return quality.movie_type_variants(t.titles, t.ratings)


def unmatched_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows whose title id has no titles row."""
    t = _tables(spark, folder)
    return quality.unmatched_ratings(t.ratings, t.titles)


def repeated_title_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids repeated in titles, ratings or crew."""
    t = _tables(spark, folder)
    return quality.repeated_title_ids(t.titles, t.ratings, t.crew)


# -- console views and stored reports --------------------------------------


def report_preview_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The console view of the first twenty ranking rows."""
    t = _tables(spark, folder)
    return job.ranking_preview(rk.movie_ranking(t.titles, t.ratings, top_n=TOP))


def report_preview_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The console view of the first twenty credit leaderboard rows."""
    t = _tables(spark, folder)
    return job.credits_preview(ranked_rows(t), t)


def reports_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ranking and then the credits; return the stored ranking."""
    return job.store_reports(_tables(spark, folder), new_folder(spark, "reports"))


# -- the rating feed -------------------------------------------------------


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_updates")


def dedup_rating_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with every delivery once."""
    return feed.dedup_rating_updates(_updates(spark, folder))


def latest_rating_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of every title in the feed."""
    return feed.latest_rating_per_title(_updates(spark, folder))


def merged_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with the feed's newest values merged in (not stored)."""
    latest = feed.latest_rating_per_title(_updates(spark, folder))
    return feed.merge_latest(read_table(spark, folder, "ratings"), latest)


def ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into ratings, store the result, and return it."""
    return tables.upsert_ratings(
        read_table(spark, folder, "ratings"), _updates(spark, folder), new_folder(spark, "ratings")
    )


def ranking_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The movie ranking on ratings merged with the feed."""
    titles = read_table(spark, folder, "titles")
    return rk.movie_ranking(titles, merged_ratings(spark, folder))


def credit_leaderboard_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The credit leaderboard on the ranking after the feed is merged."""
    t = _tables(spark, folder)
    ranked = ranked_rows(Tables(t.titles, merged_ratings(spark, folder), t.crew, t.principals, t.people))
    return cr.credit_leaderboard(ranked, t.crew, t.principals, t.people)


def late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and late deliveries per snapshot day."""
    return feed.late_update_report(_updates(spark, folder))


def conflicting_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose feed sent different values for one snapshot time."""
    return feed.conflicting_snapshots(_updates(spark, folder))


def vote_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Votes each title gained over the feed's span."""
    return feed.vote_growth(_updates(spark, folder))


def rating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each rating of a title stood."""
    return feed.rating_periods(_updates(spark, folder))


# -- raw dump lines --------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def scan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings rows parsed from every ratings dump file."""
    return dumps.parse_lines(_lines(spark, folder), "ratings")


def scan_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed titles rows parsed from every titles dump file."""
    return dumps.parse_lines(_lines(spark, folder), "titles")


def scan_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Crew rows parsed from every crew dump file; lists stay text."""
    return dumps.parse_lines(_lines(spark, folder), "crew")


def scan_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed principals rows parsed from every principals dump file."""
    return dumps.parse_lines(_lines(spark, folder), "principals")


def scan_names(spark: SparkSession, folder: str) -> DataFrame:
    """People rows parsed from every names dump file."""
    return dumps.parse_lines(_lines(spark, folder), "names")


def dump_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines that do not fit their file's schema, with the reason."""
    return dumps.validate_lines(_lines(spark, folder))


def dump_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected dump lines per file and reason."""
    return dumps.quarantine_counts(dumps.validate_lines(_lines(spark, folder)))


def dump_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store every dump file as five typed tables sliced by dump; return ratings."""
    stored = tables.store_dumps(_lines(spark, folder), new_folder(spark, "dumps"))
    return stored.select("dump", "titleId", "averageRating", "numberOfVotes")


def catalogue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all dumps to the catalogue, store it with both reports, and return the ranking."""
    root = new_folder(spark, "catalogue")
    refreshed = refresh.refresh_catalogue(_tables(spark, folder), _lines(spark, folder), root)
    return job.store_reports(refreshed, root)


def stored_dump_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Store every dump file as five typed tables; return the stored titles.

    Reads back the committed titles table, so a check of it covers the
    nine-column parse and the sliced commit together.
    """
    root = new_folder(spark, "dumps")
    tables.store_dumps(_lines(spark, folder), root)
    return tables.stored_dump_table(spark, root, "titles")
