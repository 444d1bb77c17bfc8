"""Mix sources to target weights by Poisson replication.

Every source gets a mean repetition rate: what the mix should hold of it over
what there is. A document's number of copies is drawn from the Poisson
distribution with that mean, by inverting the distribution function at a
number hashed from the document and a seed, so a rerun gives the same mix.
The copies are then put in a global random order. Everything runs as
DataFrame expressions; of the sources, only one row each is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.rows import unused_name
from reelrank.sources.tables import materialise


def poisson_steps(mean: Column) -> Column:
    """The distribution function P(X <= k) from the first k at which it matters: (first, steps).

    Covers 12 standard deviations on either side, beyond what 53-bit numbers
    can hit. Terms are added up as logarithms, so large means do not underflow.
    """
    spread = 12 * F.sqrt(mean) + 40
    first = F.greatest(F.lit(0), F.floor(mean - spread)).cast("long")
    # log(first!) by Stirling's series; exactly 0 for first = 0
    log_factorial = F.when(first == 0, F.lit(0.0)).otherwise(
        first * F.log(first) - first + 0.5 * F.log(2 * F.pi() * first) + 1 / (12 * first)
        - 1 / (360 * F.pow(first, 3)))
    start = F.struct((F.when(first == 0, 0.0).otherwise(first * F.log(mean)) - mean
                      - log_factorial).alias("log_p"),
                     F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("steps"))
    steps = F.aggregate(
        F.sequence(first, F.ceil(mean + spread).cast("long")), start,
        lambda s, k: F.struct(
            (s["log_p"] + F.log(mean) - F.log(k + 1)).alias("log_p"),
            (s["total"] + F.exp(s["log_p"])).alias("total"),
            F.concat(s["steps"], F.array(s["total"] + F.exp(s["log_p"]))).alias("steps")),
        lambda s: s["steps"])
    return F.struct(first.alias("first"), steps.alias("steps"))


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text",
                     weights: dict[str, float] | None = None, temperature: float = 0.5,
                     size: float = 1.0) -> DataFrame:
    """Per source: its share of all characters, target weight and mean repetition rate.

    ``weights`` names the target share of each source (they are scaled to sum
    to 1; sources not named get none). Without it, a source's target is its
    share to the power ``temperature``: 1 keeps the mix, 0 evens it out.
    ``size`` is the size of the whole mix against the input.
    """
    sizes = docs.groupBy(F.col(f"`{source}`").alias("source")).agg(
        F.sum(F.coalesce(F.length(f"`{text}`"), F.lit(0)) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        wanted = F.pow("size", temperature)
    else:
        wanted = F.coalesce(*[F.when(F.col("source") == name, float(w))
                              for name, w in weights.items()], F.lit(0.0))
    sizes = materialise(sizes.withColumn("wanted", wanted), "mixing-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", (F.col("size") / F.col("all_size")).alias("share"),
        F.try_divide("wanted", "all_wanted").alias("weight"),
        (F.try_divide("wanted", "all_wanted") * size * F.col("all_size") / F.col("size"))
        .alias("rate"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source: str = "source",
                text: str = "text", weights: dict[str, float] | None = None,
                temperature: float = 0.5, size: float = 1.0, seed: int = 7) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in random order.

    Returns the input's columns and ``copy`` (from 1; an input column of that
    name is replaced), ordered by a hash of document, copy and seed. Documents
    without a source are a source of their own (under ``weights``: unnamed).
    Rows that repeat an id and a text are drawn alike. An empty table gives an
    empty mix.
    """
    rates = repetition_rates(docs, source, text, weights, temperature, size)
    drawn_from = materialise(
        rates.filter("rate > 0").select("source", poisson_steps(F.col("rate")).alias("poisson")),
        "mixing-rates")
    columns = [c for c in docs.columns if c.lower() != "copy"]
    key, poisson, order = (unused_name(docs, n) for n in ("_source", "_poisson", "_order"))
    identity = [F.col(f"`{id_column}`"), F.xxhash64(f"`{text}`"), F.lit(seed)]
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity), 11) + 0.5) / F.lit(float(2 ** 53))
    copies = F.col(f"{poisson}.first") + F.size(
        F.filter(F.col(f"{poisson}.steps"), lambda step: step <= uniform))
    rates_side = drawn_from.select(F.col("source").alias(key), F.col("poisson").alias(poisson))
    return (
        docs.join(rates_side, F.col(f"`{source}`").eqNullSafe(F.col(key)))
        .withColumn("copy", copies)
        .filter("copy > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copy"))))
        .withColumn(order, F.xxhash64(*identity, F.col("copy")))
        .select(*[F.col(f"`{c}`") for c in columns], "copy", order)
        .orderBy(order)
        .drop(order))
