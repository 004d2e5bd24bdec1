"""Legal but unusual input that plain jobs must get right.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from flowtable.functions.text import fold_case, strip_cr, strip_space
from flowtable.operators.records import INTEGER_PATTERN, is_number
from flowtable.plans import extensions, live
from flowtable.plans.messages import decode_user_payloads
from tests.conftest import SMALL, rows_of_spark


def column(spark, values, make):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(make(F.col("t"))).collect()]


def test_text_helpers(spark):
    assert column(spark, ["a\r\r", "a\r", "a"], strip_cr) == ["a\r", "a", "a"]
    assert column(spark, ["\t Ann Lee \u00a0", None, " "], strip_space) == ["Ann Lee", None, ""]
    folded = column(spark, ["ſtadt", "Stadt", "ΟΔΟΣ", "οδοσ", "οδος", "straße", None], fold_case)
    assert folded == ["stadt", "stadt", "οδοσ", "οδοσ", "οδοσ", "straße", None]


def test_numbers_end_where_the_text_ends(spark):
    assert column(spark, ["12", "12\u0085", "12\n", "99999999999999999999.5", "-1.5"], is_number) == [True, False, False, False, True]
    assert column(spark, ["-99999999999999999999", "1\u0085"], lambda c: c.rlike(INTEGER_PATTERN)) == [True, False]


@pytest.mark.parametrize("payload,valid", [('{"id": 1}', True), (' {"id": 1} ', True), ('{"id": 1} junk', False), ('{"id": 1}{"id": 2}', False),
                                           ('{"id": 1}, {"id": 2}', False), ("[1]", False), ("", False), (None, False)])
def test_payloads_are_one_object(spark, payload, valid):
    assert decode_user_payloads(spark.createDataFrame([(payload,)], "payload string")).first()["valid"] == valid


def test_streams_read_tables_of_several_files(spark, scratch):
    base = os.path.join(scratch, "folders")
    for table in ("key_events", "text_lines"):
        df = spark.read.parquet(f"{SMALL}/{table}.parquet")
        df.repartitionByRange(3, df.columns[0]).sortWithinPartitions(df.columns[0]).write.parquet(f"{base}/{table}.parquet")
    for job in (extensions.user_defined_source, live.stream_tumbling_window_sum):
        assert sorted(rows_of_spark(job(spark, base)), key=repr) == sorted(rows_of_spark(job(spark, SMALL)), key=repr)
