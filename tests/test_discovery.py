"""Cold-start answers, similar movies, tags, ranking quality, backtests and named tables."""

import collections
import math

import numpy as np
import pytest

from reelrank.operators import fold_in, reports
from reelrank.operators.scoring import Factors
from reelrank.plans import  registry
from reelrank.sources.tables import load


def test_tag_spellings_that_differ_in_case_or_outer_space_are_one(spark):
    # Made-up tags.
    tags = spark.createDataFrame(
        [(1, 7, "Straße"), (2, 7, " STRASSE\t"), (2, 7, "strasse\n"), (3, 7, " \t"), (3, 7, None),
         (3, 7, "two  words")], "user_id long, movie_id long, tag string")
    assert sorted(map(tuple, reports.tag_counts(tags).collect())) == [
        (7, "strasse", 3, 2), (7, "two  words", 1, 1)]


def test_fold_in_without_a_model_finds_nobody(spark, sf01):
    empty = Factors(spark.createDataFrame([], "user_id long, features array<float>"),
                    spark.createDataFrame([], "movie_id long, features array<float>"))
    assert fold_in.fold_in_users(load(spark, sf01, "ratings"), empty).count() == 0


def test_described_version_reads_the_same_after_a_second_run(spark, sf01):
    store = registry.Registry.from_tables(spark, sf01)
    once = registry.describe_latest(store).orderBy("model", "version").collect()
    assert registry.describe_latest(store).orderBy("model", "version").collect() == once
