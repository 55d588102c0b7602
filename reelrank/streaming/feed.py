"""Streaming jobs that keep feed-derived tables current.

The feed is read with Spark's file stream source.  Restart safety comes
from each query's checkpoint folder: offsets are logged before a batch
runs and committed after it, so a stopped job resumes at the first batch
that did not finish.  The batch writers below are idempotent, so a batch
that runs twice (written, then stopped before its commit) changes nothing.

* ``start_latest_ratings`` appends, per micro-batch, the newest snapshot of
  every title the batch touched to a changelog partitioned by batch.
  Newest-wins is a maximum, so ``latest_ratings`` -- the maximum per title
  over the changelog -- is the same however the feed is cut into batches,
  and repeated or late rows change nothing or win exactly when they should.
  Every ``compact_every`` batches the current maxima are stored as a
  committed snapshot that records the last batch it covers; readers merge
  the newest snapshot with the later batches only, so reading cost stays
  bounded however long the stream runs.
* ``start_top_movies`` does the same and, after each batch, publishes the
  top movies of the ratings merged with the changelog as a new committed
  run of a stored table (see ``reelrank.plans.store``).  Titles and ratings
  are joined once, when the stream first starts; each batch only puts the
  feed's titles in place of their earlier rows.
* ``start_daily_counts`` counts snapshots per title and UTC day with a
  watermark: a day is emitted once the watermark passes its end, and a row
  is dropped when it is older than the watermark that was in force before
  the previous batch (Spark's rule for stateful operators, which never
  drops a row the previous batch could still have counted).  Every batch
  stores the state of every partition anew, however few rows it holds, so
  ``partitions`` can be set to what the feed needs.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.operators.feed import LATEST_COLUMNS, merge_latest, newest_snapshots, utc_day
from reelrank.operators.ranking import MIN_VOTES, movie_ranking, rank_titles, rated_titles
from reelrank.plans import store
from reelrank.workspace import stored

CHANGELOG = "latest_changelog"
SNAPSHOT = "latest_snapshot"
RATED = "rated_movies"
TOP = "top_movies"
BATCH = "batch_id"
COVERED = "up_to_batch"
COMPACT_EVERY = 20  # batches between snapshots of the changelog
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SNAPSHOT_SCHEMA = T.StructType([*schemas.RATING_UPDATES.fields, T.StructField(COVERED, T.LongType())])


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The rating feed as a stream of the Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schemas.RATING_UPDATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _append_newest(batch: DataFrame, batch_id: int, root: str, compact_every: int) -> None:
    newest = newest_snapshots(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
    newest.write.mode("append").partitionBy(BATCH).parquet(os.path.join(root, CHANGELOG))
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_latest(batch.sparkSession, root, batch_id)


def _snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return store.read_table(spark, root, SNAPSHOT, _SNAPSHOT_SCHEMA)
    except AnalysisException:
        return None  # nothing compacted yet


def _newest_rows(spark: SparkSession, root: str, up_to: int | None = None) -> DataFrame:
    """Newest feed rows per title: the last snapshot merged with later batches."""
    schema = T.StructType([*schemas.RATING_UPDATES.fields, T.StructField(BATCH, T.LongType())])
    log = spark.read.schema(schema).parquet(os.path.join(root, CHANGELOG))
    if up_to is not None:
        log = log.where(F.col(BATCH) <= up_to)
    cols = schemas.RATING_UPDATES.fieldNames()
    snap = _snapshot(spark, root)
    if snap is None:
        return newest_snapshots(log.select(*cols))
    covered = F.coalesce(snap.agg(F.max(COVERED)).scalar(), F.lit(-1))
    later = log.where(F.col(BATCH) > covered).select(*cols)
    return newest_snapshots(snap.select(*cols).unionByName(later))


def compact_latest(spark: SparkSession, root: str, up_to: int) -> None:
    """Store the newest rows of batches ``<= up_to`` as a committed snapshot."""
    current = _newest_rows(spark, root, up_to).withColumn(COVERED, F.lit(up_to).cast("long"))
    run = store.new_run_id()
    store.write_run(current, root, SNAPSHOT, run)
    store.commit(spark, root, run, [SNAPSHOT])


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot per title over everything the stream has written."""
    return _newest_rows(spark, root).select(*LATEST_COLUMNS)


def start_latest_ratings(
    feed: DataFrame,
    root: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep ``latest_ratings(root)`` current while the feed streams in."""
    writer = feed.writeStream.foreachBatch(lambda b, i: _append_newest(b, i, root, compact_every)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def top_movies(
    titles: DataFrame, ratings: DataFrame, latest: DataFrame, *, top_n: int = 20, min_votes: int = MIN_VOTES
) -> DataFrame:
    """The top movies of the ratings merged with the newest feed values."""
    return movie_ranking(titles, merge_latest(ratings, latest), top_n=top_n, min_votes=min_votes)


def _rated_once(titles: DataFrame, ratings: DataFrame, root: str) -> DataFrame:
    """The rated movies before the feed, joined and stored on the stream's first start."""
    spark = titles.sparkSession
    rated = rated_titles(titles, ratings)
    try:
        return store.read_table(spark, root, RATED, rated.schema)
    except AnalysisException:  # the first start
        run = store.new_run_id()
        store.write_run(rated, root, RATED, run)
        store.commit(spark, root, run, [RATED])
        return store.read_table(spark, root, RATED, rated.schema)


def published_top_movies(spark: SparkSession, root: str) -> DataFrame:
    """The most recently published top movies."""
    return store.read_table(spark, root, TOP, schemas.RANKING)


def start_top_movies(
    feed: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    root: str,
    checkpoint: str,
    *,
    top_n: int = 20,
    min_votes: int = MIN_VOTES,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Publish the top movies after every batch of the feed.

    A stream that is started again goes on with the ratings of its first start.
    """
    before = _rated_once(titles, ratings, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _append_newest(batch, batch_id, root, compact_every)
        spark = batch.sparkSession
        latest = stored(latest_ratings(spark, root), "latest-ratings")
        unchanged = before.join(latest, "titleId", "left_anti")
        rated = stored(unchanged.unionByName(rated_titles(titles, latest)), "rated-movies")
        top = rank_titles(rated, top_n=top_n, min_votes=min_votes)
        run = store.new_run_id()
        store.write_run(top, root, TOP, run)
        store.commit(spark, root, run, [TOP])

    writer = feed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts(feed: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Snapshots per title and UTC day, closed by an event-time watermark.

    Redelivered ``update_id``s count once while they are within the
    watermark.
    """
    rows = feed.withWatermark("snapshot_at", watermark).dropDuplicatesWithinWatermark(["update_id"])
    counted = rows.groupBy("titleId", F.window("snapshot_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("snapshots")
    )
    return counted.select("titleId", utc_day(F.col("w.start")).alias("day"), "snapshots")


def start_daily_counts(
    feed: DataFrame,
    path: str,
    checkpoint: str,
    *,
    watermark: str = "2 days",
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append closed (title, day) counts to Parquet files in ``path``, exactly once.

    ``partitions`` is the number of partitions the counts are kept in, at most
    the session's shuffle partitions, which are the default.  It is fixed by
    the stream's first start.
    """
    writer = (
        daily_counts(feed, watermark)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    if partitions is None:
        return writer.start()
    conf = feed.sparkSession.conf
    usual = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(min(partitions, int(usual))))
    try:
        return writer.start()  # the stream keeps the settings of its start
    finally:
        conf.set(SHUFFLE_PARTITIONS, usual)
