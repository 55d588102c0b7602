"""Estimated ratings on made-up catalogues where it is known what the ratings depend on."""

from __future__ import annotations

import random

import pytest

from reelrank.operators import estimates


def _catalogue(spark, rating_of):
    """1,500 made-up movies, rated by ``rating_of(genres, director, chance)``, and some odd ones without a rating."""
    pick = random.Random(5)
    titles, ratings, crew = [], [], []
    for i in range(1500):
        genres = [g for g in ("Drama", "War", "Comedy", "Family") if pick.random() < 0.5]
        director = f"d{i % 50}"
        year, minutes = str(pick.randint(1950, 2020)), pick.choice(["90", "\\N", None, "1x"])
        titles.append((f"t{i}", "movie", ",".join(genres) or "\\N", year, minutes))
        ratings.append((f"t{i}", rating_of(genres, i % 50, pick), 100))
        crew.append((f"t{i}", director, None))
    titles += [("new", "movie", None, None, None), ("new", "movie", "Drama", "n/a", "-5"), ("null", "movie", "", "", ""), ("show", "series", "War", "2000", "30")]
    ratings += [("null", None, 10)]
    return (
        spark.createDataFrame(titles, "titleId string, titleType string, genres string, startYear string, runtimeMinutes string"),
        spark.createDataFrame(ratings, "titleId string, averageRating double, numberOfVotes long"),
        spark.createDataFrame(crew, "titleId string, directorIds string, writerIds string"),
    )


@pytest.mark.parametrize(
    "rating_of, most",
    [
        (lambda genres, director, pick: 8.0 if "Drama" in genres else 4.0, 0.5),
        (lambda genres, director, pick: 1.0 + director * 7 % 10 * 0.9, 0.5),
        (lambda genres, director, pick: pick.uniform(1, 10), 1.05),
    ],
    ids=["genre", "director", "chance"],
)
def test_error_on_movies_kept_out(spark, rating_of, most):
    row = estimates.estimate_errors(*_catalogue(spark, rating_of)).first()
    assert 100 < row.movies < 200
    assert row.error <= most * row.errorOfMean


def test_every_unrated_movie_has_one_estimate(spark):
    titles, ratings, crew = _catalogue(spark, lambda genres, director, pick: 10.0)
    got = {r.titleId: r.estimatedRating for r in estimates.rating_estimates(titles, ratings, crew).collect()}
    assert got == {"new": pytest.approx(10.0), "null": pytest.approx(10.0)}


def test_nothing_rated(spark):
    titles, ratings, crew = _catalogue(spark, lambda genres, director, pick: None)
    assert estimates.rating_estimates(titles, ratings, crew).count() == 0
    assert estimates.estimate_errors(titles, ratings, crew).count() == 0
