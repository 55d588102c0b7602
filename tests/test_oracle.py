"""Every job with an exact answer, against its DuckDB statement.

Runs on the generated tables at sf0.01 and on the small table set with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from reelrank import jobs
from reelrank.operators import duckdb_sql as sql
from tests.oracle import differences, duckdb_rows

CASES = {
    "split_id_list": (jobs.split_id_list, sql.SPLIT_ID_LIST),
    "crew_person_rows": (jobs.crew_person_rows, sql.CREW_PERSON_ROWS),
    "director_credits": (jobs.director_credits, sql.DIRECTOR_CREDITS),
    "writer_credits": (jobs.writer_credits, sql.WRITER_CREDITS),
    "principal_credits": (jobs.principal_credits, sql.PRINCIPAL_CREDITS),
    "count_by_person": (jobs.count_by_person, sql.COUNT_BY_PERSON),
    "orphan_credit_ids": (jobs.orphan_credit_ids, sql.ORPHAN_CREDIT_IDS),
    "crew_list_anomalies": (jobs.crew_list_anomalies, sql.CREW_LIST_ANOMALIES),
    "shared_names": (jobs.shared_names, sql.SHARED_NAMES),
    "role_leaderboards": (jobs.role_leaderboards, sql.ROLE_LEADERBOARDS),
    "scan_ratings": (jobs.scan_ratings, sql.SCAN_RATINGS),
    "scan_titles": (jobs.scan_titles, sql.SCAN_TITLES),
    "scan_crew": (jobs.scan_crew, sql.SCAN_CREW),
    "scan_principals": (jobs.scan_principals, sql.SCAN_PRINCIPALS),
    "scan_names": (jobs.scan_names, sql.SCAN_NAMES),
    "dump_line_validation": (jobs.dump_line_validation, sql.DUMP_LINE_VALIDATION),
    "dump_to_tables": (jobs.dump_to_tables, sql.DUMP_TO_TABLES),
    "stored_dump_titles": (jobs.stored_dump_titles, sql.STORED_DUMP_TITLES),
    "dump_quarantine_counts": (jobs.dump_quarantine_counts, sql.DUMP_QUARANTINE_COUNTS),
    "movie_ranking": (jobs.movie_ranking, sql.MOVIE_RANKING),
    "top20_movies": (jobs.top20_movies, sql.TOP20_MOVIES),
    "ranking_supplied_mean": (jobs.ranking_supplied_mean, sql.RANKING_SUPPLIED_MEAN),
    "credit_leaderboard": (jobs.credit_leaderboard, sql.CREDIT_LEADERBOARD),
    "credit_leaderboard_top20": (jobs.credit_leaderboard_top20, sql.CREDIT_LEADERBOARD_TOP20),
    "person_credit_counts": (jobs.person_credit_counts, sql.PERSON_CREDIT_COUNTS),
    "report_preview_ranking": (jobs.report_preview_ranking, sql.REPORT_PREVIEW_RANKING),
    "report_preview_credits": (jobs.report_preview_credits, sql.REPORT_PREVIEW_CREDITS),
    "reports_to_tables": (jobs.reports_to_tables, sql.MOVIE_RANKING),
    "credit_leaderboard_after_updates": (
        jobs.credit_leaderboard_after_updates,
        sql.CREDIT_LEADERBOARD_AFTER_UPDATES,
    ),
    "heavy_credit_holders": (jobs.heavy_credit_holders, sql.HEAVY_CREDIT_HOLDERS),
    "double_counted_credits": (jobs.double_counted_credits, sql.DOUBLE_COUNTED_CREDITS),
    "rated_movies": (jobs.rated_movies, sql.RATED_MOVIES),
    "mean_votes": (jobs.mean_votes, sql.MEAN_VOTES),
    "weighted_scores": (jobs.weighted_scores, sql.WEIGHTED_SCORES),
    "ranking_per_title_type": (jobs.ranking_per_title_type, sql.RANKING_PER_TITLE_TYPE),
    "movie_type_variants": (jobs.movie_type_variants, sql.MOVIE_TYPE_VARIANTS),
    "unmatched_ratings": (jobs.unmatched_ratings, sql.UNMATCHED_RATINGS),
    "repeated_title_ids": (jobs.repeated_title_ids, sql.REPEATED_TITLE_IDS),
    "dedup_rating_updates": (jobs.dedup_rating_updates, sql.DEDUP_RATING_UPDATES),
    "latest_rating_per_title": (jobs.latest_rating_per_title, sql.LATEST_RATING_PER_TITLE),
    "ratings_upsert": (jobs.ratings_upsert, sql.RATINGS_UPSERT),
    "ranking_after_updates": (jobs.ranking_after_updates, sql.RANKING_AFTER_UPDATES),
    "late_update_report": (jobs.late_update_report, sql.LATE_UPDATE_REPORT),
    "conflicting_snapshots": (jobs.conflicting_snapshots, sql.CONFLICTING_SNAPSHOTS),
    "vote_growth": (jobs.vote_growth, sql.VOTE_GROWTH),
    "filter_title_type": (jobs.filter_title_type, sql.FILTER_TITLE_TYPE),
    "filter_min_votes": (jobs.filter_min_votes, sql.FILTER_MIN_VOTES),
    "join_titles_ratings": (jobs.join_titles_ratings, sql.JOIN_TITLES_RATINGS),
    "join_principals": (jobs.join_principals, sql.JOIN_PRINCIPALS),
    "join_crew": (jobs.join_crew, sql.JOIN_CREW),
    "join_role_counts": (jobs.join_role_counts, sql.JOIN_ROLE_COUNTS),
    "join_names": (jobs.join_names, sql.JOIN_NAMES),
    "sort_credits": (jobs.sort_credits, sql.SORT_CREDITS),
    "catalogue_credits": (jobs.catalogue_credits, sql.CATALOGUE_CREDITS),
    "people_ranking": (jobs.people_ranking, sql.PEOPLE_RANKING),
    "filmographies": (jobs.filmographies, sql.FILMOGRAPHIES),
    "frequent_collaborators": (jobs.frequent_collaborators, sql.FREQUENT_COLLABORATORS),
    "collaboration_distance": (jobs.collaboration_distance, sql.COLLABORATION_DISTANCE),
    "ranking_history": (jobs.ranking_history, sql.RANKING_HISTORY),
    "top20_spells": (jobs.top20_spells, sql.TOP20_SPELLS),
    "rating_periods": (jobs.rating_periods, sql.RATING_PERIODS),
    "similar_movies": (jobs.similar_movies, sql.SIMILAR_MOVIES),
    "title_search_records": (jobs.title_search_records, sql.TITLE_SEARCH_RECORDS),
    "catalogue_refresh": (jobs.catalogue_refresh, sql.CATALOGUE_REFRESH),
    "genre_decade_report": (jobs.genre_decade_report, sql.GENRE_DECADE_REPORT),
    "ranking_exclusions": (jobs.ranking_exclusions, sql.RANKING_EXCLUSIONS),
}
SUMMED = {"people_ranking", "genre_decade_report"}  # sums of doubles, whose last digits depend on the order of the rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_dir, table_set, name):
    folder = os.path.join(data_dir, table_set)
    job, statement = CASES[name]
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    duck_cols, duck = duckdb_rows(folder, statement)
    assert differences(df.columns, rows, duck_cols, duck, digits=9 if name in SUMMED else None) == []
