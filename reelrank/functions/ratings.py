"""Column expressions over ratings rows.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: half steps from 0.5 to 5.0.
MIN_STARS = 0.5
MAX_STARS = 5.0

# Seed and training share of the hash split.
SPLIT_SEED = 42
TRAIN_PERCENT = 80


def rated_at(ts: str | Column = "ts") -> Column:
    """Epoch seconds to a timestamp (UTC instant); null stays null, 0 is the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(col)


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """Not null, not NaN, within the star scale and on the half-star grid."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (
        r.isNotNull()
        & ~F.isnan(r)
        & (r >= F.lit(MIN_STARS))
        & (r <= F.lit(MAX_STARS))
        & ((r * 2) == F.floor(r * 2))
    )


def is_usable_rating(rating: str | Column = "rating") -> Column:
    """A rating a model can train on or be scored against: neither null nor NaN."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & ~F.isnan(r)


def split_bucket(user: str | Column = "user_id", item: str | Column = "movie_id",
                 seed: int = SPLIT_SEED) -> Column:
    """Bucket 0-99 of a pair: first 8 hex digits of md5('<seed>:<user>:<item>') mod 100.

    Depends only on the pair's values, so every copy of a pair lands on the same
    side and the split is independent of row order and partitioning.
    """
    u = F.col(user) if isinstance(user, str) else user
    i = F.col(item) if isinstance(item, str) else item
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), u.cast("string"), i.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def is_train(user: str | Column = "user_id", item: str | Column = "movie_id",
             seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    return split_bucket(user, item, seed) < F.lit(train_percent)
