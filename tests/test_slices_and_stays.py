"""Sliding counts by slices, trending words and the table function, over made-up rows and the tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowtable.functions.text import fold_case
from flowtable.operators.slices import sliding_counts
from flowtable.plans import messages, stays, words
from tests.conftest import ODD, SF, assert_same_rows, duck


@pytest.mark.parametrize("size,gap,slide", [(5, 0, 3), (4, 2, 2), (2, 0, 5), (6, 6, 4)])
def test_slices_give_every_window_its_rows(spark, size, gap, slide):
    rng = random.Random(size)
    rows = [(rng.choice("ab"), rng.randrange(-50, 200) if rng.random() < 0.9 else None) for _ in range(80)]
    want = Counter()
    for key, ms in rows:
        for end in range(-102, 400):
            if ms is not None and end % slide == 0:
                want[key, end, 0] += end - size <= ms < end
                want[key, end, 1] += end - size - gap <= ms < end - size
    got = sliding_counts(spark.createDataFrame(rows, "k string, ms bigint"), ["k"], "ms", slide, {"now": (size, 0), "before": (size + gap, size)})
    assert {(r.k, r.end_ms): (r.now, r.before) for r in got.collect()} == {
        (k, e): (want[k, e, 0], want[k, e, 1]) for k, e, _ in want if want[k, e, 0] or want[k, e, 1]}


@pytest.mark.parametrize("folder", [SF, ODD])
def test_jobs_match_sql(spark, folder):
    con = duck(folder)
    assert_same_rows(words.trending_words(spark, folder), con, words.TRENDING_WORDS_SQL)
    assert_same_rows(stays.login_address_stays(spark, folder), con, stays.LOGIN_ADDRESS_STAYS_SQL)


def test_the_table_function_runs_once_a_partition(spark):
    stays.register_stretches(spark)
    rows = [("u", 1, "Rome"), ("u", 2, "Rome"), ("v", 3, None), ("v", 4, None), ("u", 5, "Oslo"), ("u", 6, "Rome"), (None, 7, "")]
    spark.createDataFrame(rows, "key string, id bigint, shown string").selectExpr("*", "shown AS same").createOrReplaceTempView("visits_made_up")
    spark.createDataFrame([("u", "Una"), ("v", "Vic")], "key string, name string").createOrReplaceTempView("names_made_up")
    got = spark.sql("""SELECT name, number, shown, first_id, last_id, n FROM stretches_of_equal(
        TABLE(visits_made_up) PARTITION BY key ORDER BY id) JOIN names_made_up USING (key)""").collect()
    assert sorted(map(tuple, got)) == [("Una", 1, "Rome", 1, 2, 2), ("Una", 2, "Oslo", 5, 5, 1), ("Una", 3, "Rome", 6, 6, 1),
                                       ("Vic", 1, None, 3, 4, 2)]


def test_case_folds_one_character_at_a_time(spark):
    folds = {"Izmir": "izmir", "ızmir": "ızmir", "ẞ": "ß", "ΣΊΣΥΦΟΣ": "σίσυφοσ", "İ": "İ", "ǅ": "ǆ", "\u212a": "k", None: None}
    rows = spark.createDataFrame([(t,) for t in folds], "t string").select("t", fold_case(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == folds


def test_an_instant_ends_where_its_text_does(spark):
    texts = ["2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z\n", "2020-01-01T00:00:00+01:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(messages.INSTANT_PATTERN)).collect()
    assert [r[0] for r in rows] == [True, False, True]
