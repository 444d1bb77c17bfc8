"""Scoring requests: choose, validate, explode, score and answer.

A request body is ``{"dataframe_records": [{"userId": u, "movieId": m, ...}, ...]}``.
Each record keeps its position, so an answer lists one prediction per record
in input order, with null where the model cannot score (unknown user or
movie, or a NaN product) instead of silently shortening the list.

Plan shape: bodies are parsed once per chosen request (VARIANT) and written as
plain ids where two branches need them; records are exploded with their position, scored with two equi-joins against the model's
vectors, and regrouped per request; a request's group is bounded by its own
body, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import requests as rq
from reelrank.functions.vectors import dot
from reelrank.operators.scoring import Factors, score_pairs
from reelrank.sources.tables import materialise


def choose_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received_at, then the smallest body (retries collapse)."""
    first = requests.groupBy("request_id").agg(F.min(F.struct("received_at", "body")).alias("r"))
    return first.select("request_id", "r.received_at", "r.body")


def validate(requests: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid), ``valid`` and ``records`` (``user_id, movie_id`` in order).

    A body that repeats a key it does not need is valid, so the session is set
    to accept such bodies. Each body is parsed once: Spark does not copy
    what ``explode`` makes into later expressions.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checked = requests.select("*", F.explode(F.array(rq.checked("body"))).alias("_checked"))
    return checked.select(*requests.columns, "_checked.records", "_checked.reason",
                          F.col("_checked.reason").isNull().alias("valid"))


def explode_records(validated: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per record of each valid request: ``pos`` (0-based), ``user_id``, ``movie_id``."""
    exploded = validated.where(F.col("valid")).select(*keep, F.posexplode("records").alias("pos", "rec"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), "rec.user_id", "rec.movie_id")


def parse_requests(requests: DataFrame) -> DataFrame:
    return explode_records(validate(choose_requests(requests)))


def request_errors(requests: DataFrame) -> DataFrame:
    """Chosen requests whose body cannot be scored, with the reason."""
    v = validate(choose_requests(requests))
    return v.where(~F.col("valid")).select("request_id", "received_at", "reason")


def score_records(records: DataFrame, model: Factors) -> DataFrame:
    """Score exploded records keeping cold ones; NaN products become null."""
    scored = score_pairs(records, model, keep_cold=True)
    p = F.col("prediction")
    return scored.withColumn("prediction", F.when(~F.isnan(p), p))


def request_coverage(requests: DataFrame, model: Factors) -> DataFrame:
    """Per valid request: records, records with a cold user, with a cold movie, and scored."""
    v = materialise(validate(choose_requests(requests)).where(F.col("valid")).drop("body"), "valid-requests")
    recs = explode_records(v)
    # One left join per side gives both the cold flags and the score.
    users = model.users.select("user_id", F.col("features").alias("_u"))
    items = model.items.select("movie_id", F.col("features").alias("_i"))
    joined = recs.join(users, "user_id", "left").join(items, "movie_id", "left")
    p = dot("_u", "_i", model.rank)
    flags = joined.groupBy("request_id").agg(
        F.count(F.when(F.col("_u").isNull(), F.lit(1))).alias("n_cold_user"),
        F.count(F.when(F.col("_i").isNull(), F.lit(1))).alias("n_cold_item"),
        F.count(F.when(p.isNotNull() & ~F.isnan(p), F.lit(1))).alias("n_scored"))
    base = v.select("request_id", F.size("records").alias("n_records"))
    return base.join(flags, "request_id", "left").select(
        "request_id", F.col("n_records").cast("int").alias("n_records"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_cold_user", "n_cold_item", "n_scored")])


def answer_requests(requests: DataFrame, model: Factors) -> DataFrame:
    """One row per request_id: ``valid``, ``reason`` and ``predictions`` in record order.

    Valid requests get one element per record (repeats kept, null where
    unscorable), an empty array for an empty record list; invalid requests get null.
    """
    v = materialise(validate(choose_requests(requests)).drop("body"), "checked-requests")
    scored = score_records(explode_records(v), model)
    per_request = scored.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "prediction"))).alias("_p"))
    answered = v.select("request_id", "received_at", "valid", "reason").join(
        per_request, "request_id", "left")
    preds = F.when(F.col("valid"), F.coalesce(F.transform("_p", lambda s: s["prediction"]),
                                              F.array().cast("array<float>")))
    return answered.select("request_id", "received_at", "valid", "reason",
                           preds.cast("array<float>").alias("predictions"))


def response_json(answers: DataFrame) -> DataFrame:
    """The response body of each valid request: ``{"predictions": [...]}``."""
    return answers.where(F.col("valid")).select(
        "request_id", F.to_json(F.struct("predictions")).alias("response"))
