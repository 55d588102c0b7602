"""Likely ratings of movies that have none, learned from the movies that do.

An estimate has two parts:

1. A ridge regression on what the titles table says: genres, decade and
   running time.  Each value is one feature, and so is a missing one.
2. The mean effect of the movie's directors.  A director's effect is the mean
   of what the regression leaves over on their movies, drawn towards 0.  How
   strongly depends on how much directors differ and how much the movies of one
   director do, both measured on the data.  So effects vanish where directors
   make no difference, and stand nearly whole where they explain the ratings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.idlist import MISSING, id_list
from reelrank.operators.ranking import MOVIE
from reelrank.operators.skew import join_unique_side
from reelrank.workspace import stored

FEATURES = 512  # features are hashed to so many places; there are about a hundred
PENALTY = 300.0  # the ridge penalty, as a number of movies
LOWEST, HIGHEST = 1.0, 10.0
KEPT_OUT = 10  # one title in so many is kept out to measure the error


@dataclass(frozen=True)
class RatingModel:
    """The regression and ``(directorId, effect)``."""

    regression: LinearRegressionModel
    directors: DataFrame


def _step(column: str, width: int, most: int) -> Column:
    """A number in text, as ``column`` and its step of ``width``; text that is no number has a feature of its own."""
    number = F.least(F.col(column).try_cast("double"), F.lit(most))
    return F.concat(F.lit(f"{column}="), F.coalesce(F.floor(number / width).cast("string"), F.lit("")))


def _features(titles: DataFrame) -> DataFrame:
    """``(titleId, features, ...)`` for every row of ``titles``, with its other columns."""
    genres = F.when(F.col("genres") != MISSING, F.split("genres", ",", -1))
    words = F.concat(
        F.coalesce(F.array_distinct(genres), F.array(F.lit("genres="))),
        F.array(_step("startYear", 10, 3000), _step("runtimeMinutes", 30, 240)),
    )
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashed.transform(titles.withColumn("words", words)).drop("words", "genres", "startYear", "runtimeMinutes")


def title_directors(crew: DataFrame) -> DataFrame:
    """``(titleId, directorId)``, each pair once."""
    rows = crew.select("titleId", F.explode(id_list("directorIds")).alias("directorId"))
    return rows.where("directorId != ''").distinct()


def fit_ratings(rated: DataFrame, directors: DataFrame) -> RatingModel:
    """Learn from ``rated``: ``(titleId, averageRating, features)``, at least one row."""
    regression = LinearRegression(
        labelCol="averageRating", solver="normal", regParam=PENALTY / rated.count(), predictionCol="expected"
    ).fit(rated)
    left = regression.transform(rated).groupBy("titleId").agg(F.avg(F.col("averageRating") - F.col("expected")).alias("left"))
    per = join_unique_side(directors, left, "titleId").groupBy("directorId").agg(
        F.count("*").alias("n"), F.avg("left").alias("mean"), F.var_pop("left").alias("spread")
    )
    per = stored(per, "directors")
    n, mean = F.col("n"), F.col("mean")
    sums = per.agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("directors"),
        F.sum(n * F.col("spread")).alias("within"),
        F.sum(n * mean * mean).alias("between"),
    )
    within = F.coalesce(F.try_divide(F.col("within"), F.col("rows") - F.col("directors")), F.lit(0.0))
    noise = sums.select(F.when(F.col("rows") > F.col("directors"), within).alias("noise"), "*")
    # Without two movies of one director, nothing tells effects from chance.
    differ = F.greatest(F.lit(0.0), (F.col("between") - F.col("directors") * F.col("noise")) / F.col("rows"))
    scale = noise.select(F.struct("noise", F.when(F.col("noise").isNotNull(), differ).alias("differ")).alias("s")).scalar()
    known = per.withColumn("s", scale)
    weight = F.try_divide(n * F.col("s.differ"), n * F.col("s.differ") + F.col("s.noise"))
    return RatingModel(regression, stored(known.select("directorId", (mean * F.coalesce(weight, F.lit(0.0))).alias("effect")), "effects"))


def estimate_ratings(model: RatingModel, movies: DataFrame, directors: DataFrame) -> DataFrame:
    """``(titleId, estimatedRating)`` for every title id of ``movies``: ``(titleId, features)``."""
    expected = model.regression.transform(movies).groupBy("titleId").agg(F.avg("expected").alias("expected"))
    effects = join_unique_side(directors, model.directors, "directorId").groupBy("titleId").agg(F.avg("effect").alias("effect"))
    rating = F.col("expected") + F.coalesce("effect", F.lit(0.0))
    return expected.join(effects, "titleId", "left").select(
        "titleId", F.least(F.greatest(rating, F.lit(LOWEST)), F.lit(HIGHEST)).alias("estimatedRating")
    )


def _movies(titles: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The features of all movies, and of the rated ones with each of their ratings."""
    movies = titles.where(F.col("titleType") == MOVIE).select("titleId", "genres", "startYear", "runtimeMinutes")
    movies = stored(_features(movies), "movie-features")
    known = ratings.where("averageRating IS NOT NULL").select("titleId", "averageRating")
    return movies, stored(movies.join(known, "titleId"), "rated-features")


def rating_estimates(titles: DataFrame, ratings: DataFrame, crew: DataFrame) -> DataFrame:
    """``(titleId, estimatedRating)`` for every movie without a rating; no rows if nothing is rated."""
    movies, rated = _movies(titles, ratings)
    if rated.isEmpty():
        return movies.limit(0).select("titleId", F.lit(0.0).alias("estimatedRating"))
    directors = stored(title_directors(crew), "title-directors")
    unrated = movies.join(rated.select("titleId"), "titleId", "left_anti")
    return estimate_ratings(fit_ratings(rated, directors), unrated, directors)


def estimate_errors(titles: DataFrame, ratings: DataFrame, crew: DataFrame) -> DataFrame:
    """``(movies, error, errorOfMean)``: root mean square errors on a tenth of the rated movies, kept out.

    ``errorOfMean`` is that of guessing the mean rating of the others.  No
    rows if there are too few movies to keep any out.
    """
    _, rated = _movies(titles, ratings)
    out = F.pmod(F.xxhash64("titleId"), F.lit(KEPT_OUT)) == 0
    learned, kept = rated.where(~out), rated.where(out)
    if learned.isEmpty() or kept.isEmpty():
        return rated.limit(0).select(F.lit(0).cast("long").alias("movies"), F.lit(0.0).alias("error"), F.lit(0.0).alias("errorOfMean"))
    directors = stored(title_directors(crew), "title-directors")
    estimated = estimate_ratings(fit_ratings(learned, directors), kept.select("titleId", "features"), directors)
    true = kept.groupBy("titleId").agg(F.avg("averageRating").alias("rating"))
    mean = learned.agg(F.avg("averageRating")).scalar()
    both = true.join(estimated, "titleId").withColumn("mean", mean)
    return both.agg(
        F.count("*").alias("movies"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("estimatedRating"), 2))).alias("error"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mean"), 2))).alias("errorOfMean"),
    )
