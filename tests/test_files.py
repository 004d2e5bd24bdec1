from datetime import datetime, timezone

from pyspark.sql import functions as F

from flowtable.plans import files
from tests.conftest import SF, rows_of_spark


def test_json_roundtrip_keeps_every_row(spark):
    back = files.json_users_roundtrip(spark, SF)
    assert back.columns == files.ACCOUNT_COLUMNS
    types = dict(back.dtypes)
    assert types["age"] == "bigint" and types["salary"] == "double" and types["sex"] == "boolean"
    assert types["birthday"] == "string" and types["updated_at"] == "string"
    src = spark.read.parquet(f"{SF}/accounts.parquet")
    want = sorted(map(repr, rows_of_spark(src.select(
        "user_id", "username", "sex", F.col("age").cast("long"), "dept", "salary",
        F.date_format("birthday", "yyyy-MM-dd"), "city", F.unix_micros("updated_at")))))
    got = sorted(map(repr, rows_of_spark(back.select(
        "user_id", "username", "sex", "age", "dept", "salary", "birthday", "city",
        F.unix_micros(F.col("updated_at").cast("timestamp"))))))
    assert got == want


def test_merge_is_idempotent_and_order_free(spark, scratch):
    # Made-up account versions: u1 has two versions, u2 one with null fields.
    def ts(h):
        return datetime(2026, 1, 1, h, tzinfo=timezone.utc)

    schema = ("user_id string, username string, sex boolean, age int, dept string, salary double, "
              "birthday date, city string, updated_at timestamp")
    a = spark.createDataFrame([("u1", "Old", True, 30, "ops", 1.0, None, "X", ts(1))], schema)
    b = spark.createDataFrame([("u1", "New", None, None, None, None, None, None, ts(2)),
                               ("u2", None, None, None, None, None, None, None, ts(1))], schema)
    results = []
    for i, order in enumerate([[a, b], [b, a], [a, b, b, a]]):
        root = f"{scratch}/merge{i}"
        for batch in order:
            files.merge_account_changes(spark, root, batch)
        results.append(sorted(rows_of_spark(files.current_table(spark, root))))
    assert results[0] == results[1] == results[2]
    assert [r[:2] for r in results[0]] == [("u1", "New"), ("u2", None)]
    assert results[0][0][2] is None
