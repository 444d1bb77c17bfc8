"""Streams that remember: ratings that follow a scoring request, and bursts of ratings.

Both forget what can no longer matter once the arrival times of new rows have
passed it, so their state stays bounded. Rows must land roughly in the order of
``received_at``; one that comes more than ``LATENESS`` behind is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.operators.requests import validate
from reelrank.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA
from reelrank.streaming.jobs import append, landing_stream

LATENESS = "1 hour"
FOLLOWED_FOR = "168 hours"
BURST_ROWS = 5
BURST_PAUSE_SECONDS = 3600
USER_GROUPS = 512


def asked_users(requests: DataFrame) -> DataFrame:
    """One row per request row and user named in it, with the movies to be scored for them."""
    valid = validate(requests).where("valid")
    named = valid.select("*", F.explode(F.array_distinct("records.user_id")).alias("asked_user"))
    own = F.filter("records", lambda r: r["user_id"] == F.col("asked_user"))
    return named.select("request_id", F.col("received_at").alias("requested_at"), "asked_user",
                        F.transform(own, lambda r: r["movie_id"]).alias("scored"))


def follow_requests(requests: DataFrame, ratings: DataFrame, watched: bool = True) -> DataFrame:
    """Each request row with every rating that a user named in it lands within 7 days.

    Works on streams and tables alike; ``watched`` sets the watermarks that let
    a stream forget requests after 7 days and ratings once newer requests came.
    """
    asked = asked_users(requests)
    landed = ratings.select("user_id", "movie_id", "rating", "ts", F.col("received_at").alias("landed_at"))
    if watched:
        asked, landed = asked.withWatermark("requested_at", LATENESS), landed.withWatermark("landed_at", LATENESS)
    follows = (F.col("asked_user") == F.col("user_id")) & (F.col("landed_at") > F.col("requested_at")) \
        & (F.col("landed_at") <= F.col("requested_at") + F.expr(f"INTERVAL {FOLLOWED_FOR}")) \
        & (F.timestamp_seconds("ts") >= F.col("requested_at"))
    return asked.join(landed, follows).select(
        "request_id", "requested_at", "user_id", "movie_id", "rating", "ts", "landed_at",
        F.coalesce(F.array_contains("scored", F.col("movie_id")), F.lit(False)).alias("was_scored"))


def request_followups(spark: SparkSession, requests: str, ratings: str, table: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Link landing requests with landing ratings, and append each link to ``table`` once."""
    return append(follow_requests(landing_stream(spark, requests, REQUESTS_SCHEMA, files_per_trigger),
                                  landing_stream(spark, ratings, RATINGS_SCHEMA, files_per_trigger)),
                  table, checkpoint)


def bursts_by_user(users: np.ndarray, times: np.ndarray, runs: np.ndarray, pause: int,
              size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of arrival times that reach ``size`` rows: user, first and ``size``-th time of each.

    Rows come in any order. ``runs`` has a column for each user whose last run was
    open before them (user, its first and last time, its rows), sorted by user; the
    last item returned is the same after them.
    """
    order = np.lexsort((times, users))
    users, times = users[order], times[order]
    new_user = np.diff(users, prepend=users[0] - 1) != 0
    starts = np.flatnonzero(new_user | (np.diff(times, prepend=times[0]) >= pause))
    user, first, rows = users[starts], times[starts], np.diff(starts, append=len(times))
    known = np.zeros(len(starts), np.int64)
    if runs.shape[1]:
        # The first run of a user may go on with the open one.
        at = np.minimum(np.searchsorted(runs[0], user), runs.shape[1] - 1)
        goes_on = new_user[starts] & (runs[0][at] == user) & (first - runs[2][at] < pause)
        known[goes_on], first[goes_on] = runs[3][at[goes_on]], runs[1][at[goes_on]]
    burst = (known < size) & (known + rows >= size)
    last = np.append(starts[1:], len(times)) - 1
    latest = np.append(new_user[starts[1:]], True)
    now = np.stack([user, first, times[last], known + rows])[:, latest]
    kept = np.concatenate([runs[:, ~np.isin(runs[0], user)], now], axis=1)
    return user[burst], first[burst], times[(starts + size - known - 1)[burst]], \
        kept[:, np.argsort(kept[0])]


def bursts_in(times: np.ndarray, began: int, last: int, n: int, pause: int,
              size: int) -> tuple[np.ndarray, np.ndarray, tuple[int, int, int]]:
    """As ``bursts_by_user``, for one user: first and ``size``-th time of each burst, and the open run.

    ``began``, ``last`` and ``n`` describe the run that was open before (``n`` 0: none).
    """
    runs = np.array([[0], [began], [last], [n]])[:, :min(n, 1)]
    _, first, reached, runs = bursts_by_user(np.zeros(len(times), np.int64), times, runs, pause, size)
    return first, reached, tuple(runs[1:, 0].tolist())


def burst_alerts(ratings: DataFrame, size: int = BURST_ROWS, pause: int = BURST_PAUSE_SECONDS) -> DataFrame:
    """An alert as soon as a user's ratings, each within ``pause`` seconds of the last, number ``size``.

    One alert per run of ratings. A user is forgotten after a pause. Users are
    watched in ``USER_GROUPS`` groups, each with one state, as a call for every
    user would take far longer than the work in it.
    """
    micros = pause * 1_000_000

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(frames))
        runs = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(4, -1)
        user, began, alerted, runs = bursts_by_user(
            rows["user"].to_numpy(), rows["at"].to_numpy(), runs, micros, size)
        # Rows that could still go on with these runs would come too late.
        watermark = state.getCurrentWatermarkMs()
        runs = runs[:, runs[2] + micros > watermark * 1000]
        state.update((runs.tobytes(),))
        last = int(runs[2].max(initial=0))
        state.setTimeoutTimestamp(max((last + micros) // 1000, watermark) + 1)
        yield pd.DataFrame({"user_id": pd.array(user, "Int64") if key[1] else pd.array([None] * len(user), "Int64"),
                            "began": began, "alerted": alerted})

    # Users without an id are one user, in a group of its own.
    rows = ratings.select(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("part"),
                          F.col("user_id").isNotNull().alias("known"), "received_at",
                          F.coalesce("user_id", F.lit(0)).alias("user"), F.unix_micros("received_at").alias("at"))
    return rows.withWatermark("received_at", LATENESS).groupBy("part", "known").applyInPandasWithState(
        watch, "user_id bigint, began bigint, alerted bigint", "runs binary", "append",
        GroupStateTimeout.EventTimeTimeout).select(
        "user_id", F.timestamp_micros("began").alias("started_at"),
        F.timestamp_micros("alerted").alias("alerted_at"))


def rating_burst_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch landing ratings for bursts of one user, and append each alert to ``table`` once."""
    return append(burst_alerts(landing_stream(spark, landing, RATINGS_SCHEMA, files_per_trigger)),
                  table, checkpoint)


# Expected results as DuckDB SQL over views named like the tables, used by the tests.
REQUEST_FOLLOWUPS_SQL = """
WITH bodies AS (SELECT row_number() OVER () AS k, request_id, received_at,
                       CASE WHEN json_valid(body) THEN body END AS body FROM requests),
records AS (SELECT k, unnest(CAST(json_extract(body, '$.dataframe_records[*]') AS JSON[])) AS r
            FROM bodies WHERE json_type(body, '$.dataframe_records') = 'ARRAY'),
whole AS (SELECT k FROM records GROUP BY k
          HAVING bool_and(coalesce(json_type(r, '$.userId') IN ('BIGINT', 'UBIGINT')
                               AND json_type(r, '$.movieId') IN ('BIGINT', 'UBIGINT'), false))),
pairs AS (SELECT k, CAST(json_extract(r, '$.userId') AS BIGINT) AS user_id,
                 list(CAST(json_extract(r, '$.movieId') AS BIGINT)) AS scored
          FROM records JOIN whole USING (k) GROUP BY ALL)
SELECT b.request_id, b.received_at AS requested_at, t.user_id, t.movie_id, t.rating, t.ts,
       t.received_at AS landed_at, coalesce(list_contains(p.scored, t.movie_id), false) AS was_scored
FROM pairs p JOIN bodies b USING (k) JOIN ratings t ON t.user_id = p.user_id
WHERE t.received_at > b.received_at AND t.received_at <= b.received_at + INTERVAL 168 HOURS
  AND to_timestamp(t.ts) >= b.received_at"""

RATING_BURST_ALERTS_SQL = """
WITH steps AS (SELECT user_id, received_at,
                      coalesce(received_at - lag(received_at) OVER w >= INTERVAL 1 HOUR, true) AS new
               FROM ratings WINDOW w AS (PARTITION BY user_id ORDER BY received_at)),
runs AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY received_at) AS k
         FROM steps)
SELECT user_id, min(received_at) AS started_at, list_sort(list(received_at))[5] AS alerted_at
FROM runs GROUP BY user_id, k HAVING count(*) >= 5"""
