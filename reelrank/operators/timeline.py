"""What was known at each moment: running totals over time, and jobs built on them.

``carry_forward`` is the common step. It sorts steps in time across the whole
cluster, adds up each part on its own and carries the totals of earlier parts
over, so a movie or user with a third of all rows is spread over many tasks,
where a plain window would put it into one. The same step carries the latest
value forward instead of a sum, which makes it an as-of join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable_rating
from reelrank.functions.vectors import exact_dot
from reelrank.sources.tables import materialise

# A pause of this many seconds ends a sitting.
SITTING_PAUSE = 1800


def add(left: Column, right: Column) -> Column:
    """The sum of two totals, of which one or both may be missing."""
    return F.coalesce(left + right, left, right)


# How totals of two stretches of time combine, by the aggregate that makes them.
COMBINE: dict[Callable, Callable] = {F.sum: add, F.max: F.greatest}


def carry_forward(steps: DataFrame, keys: list[str], at: str, totals: dict[str, Callable],
                  inclusive: bool = True) -> DataFrame:
    """Replace each column of ``totals`` by its running total along ``at``, per ``keys``.

    ``steps`` has one row per key and moment. ``totals`` gives ``F.sum`` or
    ``F.max`` for each column; nulls add nothing. A row counts itself unless
    ``inclusive`` is off. A total without any row before it is null. Other
    columns stay as they are.
    """
    cut = materialise(steps.repartitionByRange(*keys, at).withColumn("part", F.spark_partition_id()), "timeline")
    within = Window.partitionBy(*keys, "part").orderBy(at) \
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # One row for each part that a key has; most keys have one.
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy(*keys, "part").agg(*[total(c).alias(c) for c, total in totals.items()]) \
        .select(*keys, "part", *[total(c).over(earlier).alias(f"carried_{c}") for c, total in totals.items()])
    running = cut.withColumns({c: total(c).over(within) for c, total in totals.items()})
    combined = {c: COMBINE[total](F.col(c), F.col(f"carried_{c}")) for c, total in totals.items()}
    return running.join(carried, [*keys, "part"]).withColumns(combined).select(*steps.columns)


def dated(ratings: DataFrame) -> DataFrame:
    """Ratings with a usable event time."""
    return ratings.where(F.col("ts") >= 1)


def totals_before(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and ``ts``: the number and mean of the ratings given strictly earlier."""
    usable = F.when(is_usable_rating("rating"), F.col("rating"))
    steps = ratings.groupBy(key, "ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum(usable).alias("stars"), F.count(usable).alias("rated"))
    before = carry_forward(steps, [key], "ts", {"n": F.sum, "stars": F.sum, "rated": F.sum}, inclusive=False)
    return before.select(key, "ts", F.coalesce("n", F.lit(0)).alias(f"{name}_n_before"),
                         (F.col("stars") / F.nullif("rated", F.lit(0))).alias(f"{name}_avg_before"))


def features_before_rating(ratings: DataFrame) -> DataFrame:
    """Every rating with what its movie and its user had received and given just before it.

    Ratings of the same second don't count for each other. Rows without a movie
    or a time are left out; repeated ones stay and count as often.
    """
    rows = dated(ratings).where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rating", "ts")
    # Written first, so that a second in which one movie gets very many ratings can be split.
    movies = materialise(totals_before(rows, "movie_id", "movie"), "movie-totals")
    users = materialise(totals_before(rows, "user_id", "user"), "user-totals")
    return rows.join(movies, ["movie_id", "ts"]).join(users, ["user_id", "ts"]).select(
        "user_id", "movie_id", "rating", "ts", "movie_n_before", "movie_avg_before", "user_n_before",
        "user_avg_before")


def in_force(moments: DataFrame, at: str, moves: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Per distinct moment: the last alias move up to it, and the newest version registered by then.

    ``moves`` has ``set_at, seq, version`` of one alias; of moves made at once
    the highest ``seq`` counts. Columns: ``at``, ``move`` (a struct of these, null
    before the first one) and ``newest``.
    """
    move = F.struct("set_at", "seq", "version")
    events = moments.select(F.col(at).alias("at"), F.lit(None).cast(moves.select(move).schema[0].dataType)
                            .alias("move"), F.lit(None).cast("int").alias("newest"))
    events = events.union(moves.select("set_at", move, F.lit(None).cast("int")))
    if versions is not None:
        events = events.union(versions.select("created_at", F.lit(None).cast(events.schema["move"].dataType),
                                              "version"))
    steps = events.where("at IS NOT NULL").groupBy("at").agg(F.max("move").alias("move"),
                                                             F.max("newest").alias("newest"))
    one = steps.withColumn("model", F.lit(0))
    return carry_forward(one, ["model"], "at", {"move": F.max, "newest": F.max}).drop("model")


def served_version_audit(requests: DataFrame, moves: DataFrame, versions: DataFrame) -> DataFrame:
    """For each request, the version that the alias named then, and whether a newer one existed."""
    known = materialise(in_force(requests, "received_at", moves, versions), "versions-in-force")
    served = F.col("move.version")
    return requests.select("request_id", "received_at").join(
        known.withColumnRenamed("at", "received_at"), "received_at", "left").select(
        "request_id", "received_at", served.alias("served_version"), F.col("move.set_at").alias("served_since"),
        F.col("newest").alias("newest_version"), (F.col("newest") > served).alias("is_outdated"))


def accuracy_by_week(ratings: DataFrame, moves: DataFrame, factors: DataFrame) -> DataFrame:
    """Error of the version in force when each rating was given, per week and version.

    ``factors`` has ``version, side, id, features``, one row each. Ratings from
    before the first version, and those without stars or a movie, are left out.
    """
    rows = ratings.where(F.col("movie_id").isNotNull() & is_usable_rating("rating") & F.col("ts").isNotNull()) \
        .withColumn("at", F.timestamp_seconds("ts"))
    known = materialise(in_force(rows, "at", moves).where("move IS NOT NULL")
                        .select("at", F.col("move.version").alias("version")), "versions-in-force")
    users = materialise(factors.where("side = 'user'").select(
        "version", F.col("id").alias("user_id"), F.col("features").alias("u")), "user-vectors")
    items = materialise(factors.where("side = 'item'").select(
        "version", F.col("id").alias("movie_id"), F.col("features").alias("i")), "item-vectors")
    product = exact_dot("u", "i")
    scored = rows.join(known, "at").join(users, ["version", "user_id"], "left") \
        .join(items, ["version", "movie_id"], "left") \
        .select("at", "version", "rating", F.when(F.abs(product) < float("inf"), product).alias("prediction"))
    stars = F.when(F.col("prediction").isNotNull(), F.col("rating"))
    return scored.groupBy(F.to_date(F.date_trunc("week", "at")).alias("week"), "version").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count("prediction").alias("n_scored"),
        F.avg(stars).alias("mean_rating"), F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(F.pow(stars - F.col("prediction"), 2))).alias("rmse"))


def rating_sessions(ratings: DataFrame, pause: int = SITTING_PAUSE) -> DataFrame:
    """Each user's sittings: ratings that follow each other within less than ``pause`` seconds."""
    rows = dated(ratings)
    seconds = rows.select("user_id", "ts", F.col("ts").alias("last")).distinct()
    before = carry_forward(seconds, ["user_id"], "ts", {"last": F.max}, inclusive=False)
    begins = before.select("user_id", "ts", F.when(
        F.col("last").isNull() | (F.col("ts") - F.col("last") >= pause), F.col("ts")).alias("began"))
    sitting = materialise(carry_forward(begins, ["user_id"], "ts", {"began": F.max}), "sittings")
    usable = F.when(is_usable_rating("rating"), F.col("rating"))
    # Movies are told apart before they are counted, so that no sitting is held whole.
    per_movie = rows.join(sitting, ["user_id", "ts"]).groupBy("user_id", "began", "movie_id").agg(
        F.max("ts").alias("ended"), F.count(F.lit(1)).alias("n"), F.sum(usable).alias("stars"),
        F.count(usable).alias("rated"))
    return per_movie.groupBy("user_id", "began").agg(
        F.max("ended").alias("ended"), F.sum("n").alias("n_ratings"), F.count("movie_id").alias("n_movies"),
        (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating")).select(
        "user_id", F.timestamp_seconds("began").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
        "n_ratings", "n_movies", "avg_rating")
