import re
from collections import Counter

from flowtable.plans import words as plan
from flowtable.operators import words
from tests.conftest import SF, assert_same_rows, rows_of_spark


def test_word_count_files_matches_sql(spark, oracle):
    df = plan.word_count_files(spark, SF)
    assert df.columns == ["word", "count"]
    assert_same_rows(df, oracle, plan.WORD_COUNT_SQL, ordered=True)


def test_lowercase_word_count(spark, oracle):
    assert_same_rows(plan.word_count_lowercase(spark, SF), oracle, plan.LOWERCASE_WORD_COUNT_SQL)


def test_prefix_word_count(spark, oracle):
    assert_same_rows(plan.prefix_word_count(spark, SF), oracle, plan.PREFIX_WORD_COUNT_SQL)


def test_case_copies_against_python(spark):
    # Python's str.upper/lower apply the same full Unicode case mapping as the JVM
    # (for example 'ß' upper-cases to 'SS'), which SQL engines with simple mappings lack.
    lines = [r.line for r in spark.read.parquet(f"{SF}/text_lines.parquet").collect()]
    want = Counter()
    for line in lines:
        for tok in re.split("[ \t\n\x0b\f\r]+", line):
            if tok:
                want[tok.upper()] += 1
                want[tok.lower()] += 1
    got = dict(rows_of_spark(plan.token_case_copies(spark, SF)))
    assert got == dict(want)


def test_observed_metrics(spark, oracle):
    assert_same_rows(plan.observed_side_metrics(spark, SF), oracle, plan.TEXT_METRICS_SQL)


def test_tokenizer_edge_cases(spark):
    # Tabs, CR, VT/FF, no-break space and empty lines.
    lines = spark.createDataFrame(
        [("a\tb  c\r",), ("",), ("   ",), ("x y zel, zel",), ("\x0bq\x0cq",), ("Qua qua",)],
        "line string")
    got = dict(rows_of_spark(words.word_count(lines)))
    assert got == {"a": 1, "b": 1, "c": 1, "x y": 1, "zel,": 1, "zel": 1, "q": 2,
                   "Qua": 1, "qua": 1}
    low = dict(rows_of_spark(words.lowercase_word_count(lines)))
    assert low["a\tb"] == 1 and low["c\r"] == 1 and low["qua"] == 2


def test_case_copies_digits_count_twice(spark):
    lines = spark.createDataFrame([("7 Ab",)], "line string")
    got = dict(rows_of_spark(words.case_copies_count(lines)))
    assert got == {"7": 2, "AB": 1, "ab": 1}
