import json
import os
from datetime import datetime, timezone

import pytest

from flowtable.plans import messages as plan
from flowtable.sinks.tables import read_current
from flowtable.sources import msglog
from flowtable.streaming.delivery import LOG_SCHEMA
from tests.conftest import SF, assert_same_rows, rows_of_spark

CASES = [
    (plan.idempotent_publish_dedup, plan.IDEMPOTENT_DEDUP_SQL),
    (plan.atomic_batch_publish, plan.ATOMIC_PUBLISH_SQL),
    (plan.log_ingest_with_metadata, plan.LOG_INGEST_SQL),
    (plan.message_relay_exactly_once, plan.MESSAGE_RELAY_SQL),
    (plan.publish_counts_to_log, plan.PUBLISH_COUNTS_SQL),
    (plan.user_log_to_table, plan.USER_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, oracle, job, sql):
    assert_same_rows(job(spark, SF), oracle, sql)


def _decode_by_rules(payload):
    """Straightforward Python statement of the payload rules."""
    import re
    try:
        obj = json.loads(payload)
    except ValueError:
        return (False, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None)
    i = obj.get("id")
    if not (isinstance(i, int) and not isinstance(i, bool) and -2**31 <= i < 2**31):
        return (False, None, None, None)
    u = obj.get("username")
    if u is not None and not isinstance(u, str):
        return (False, None, None, None)
    b = obj.get("birthday")
    ts = None
    if b is not None:
        if not isinstance(b, str) or not re.match(plan.INSTANT_PATTERN, b):
            return (False, None, None, None)
        ts = datetime.fromisoformat(b.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    return (True, i, u, ts.isoformat() if ts else None)


def test_user_payload_decode_against_python(spark):
    got = {(p, o): rest for p, o, *rest in rows_of_spark(plan.user_payload_decode(spark, SF))}
    src = spark.read.parquet(f"{SF}/msg_log.parquet").where("topic = 'user.payload'").collect()
    assert len(got) == len(src)
    for r in src:
        assert tuple(got[(r.part_no, r.offset)]) == _decode_by_rules(r.payload), r.payload


def test_payload_edge_cases(spark):
    # Made-up payloads covering each rule.
    rows = [('{"id": 5, "username": "a", "birthday": "1990-01-01T00:00:00Z"}',), ('{"id": "5"}',),
            ('{"id": 5.0}',), ('{"id": 3000000000}',), ('{"id": 1',), ('',), ('{"id": 7, "username": null}',),
            ('[1]',), ('{"id": 8, "x": [1, 2]}',), ('{"id": 9, "birthday": "1990-01-01"}',), ('{"id": 10, "username": 3}',)]
    df = spark.createDataFrame(rows, "payload string")
    got = [r[1] for r in rows_of_spark(plan.decode_user_payloads(df).select("payload", "valid"))]
    assert got == [True, False, False, False, False, False, True, False, True, False, False]


def test_wide_column_scan_against_python(spark):
    cells = spark.read.parquet(f"{SF}/wide_cells.parquet").collect()
    best = {}
    for c in cells:
        if c.family != "cf1" or c.qualifier not in plan.WIDE_COLUMNS:
            continue
        k = (c.row_key, c.qualifier)
        if k not in best or c.version > best[k][0]:
            best[k] = (c.version, None if c.cell_value is None else bytes(c.cell_value).decode("utf-8", "replace"))
    want = {}
    for (rk, q), (_, v) in best.items():
        want.setdefault(rk, {})[q] = v
    got = {r[0]: dict(zip(plan.WIDE_COLUMNS, r[1:])) for r in rows_of_spark(plan.wide_column_scan(spark, SF))}
    assert got.keys() == want.keys()
    for rk, vals in want.items():
        for q in plan.WIDE_COLUMNS:
            assert got[rk][q] == vals.get(q), (rk, q)


def test_kafka_records_carry_stable_ids(spark):
    from flowtable.plans import messages as plan_messages
    from flowtable.sinks.kafka import kafka_records
    counts = plan_messages.publish_counts_to_log(spark, SF)
    recs = kafka_records(counts, "key", "value", topic="word-counts", id_cols=["key", "value"])
    assert recs.columns == ["key", "value", "topic", "headers"]
    once = {r[0]: bytes(r[3][0][1]) for r in recs.collect()}
    again = {r[0]: bytes(r[3][0][1]) for r in recs.collect()}
    assert once == again and len(set(once.values())) == len(once)


def test_user_table_grows_with_the_log_and_ignores_late_retries(spark, scratch):
    # Made-up records: user 1 renames, then a retry of the first record arrives in a later portion.
    base = os.path.join(scratch, "growing-log")
    records = [
        [(0, "m1", '{"id": 1, "username": "old"}', None), (1, "m2", '{"id": 1, "username": "new"}', None)],
        [(2, "m1", '{"id": 1, "username": "old"}', None), (3, "m3", '{"id": 2', None), (4, "m4", '{"id": 3}', "abort")],
    ]
    for portion in records:
        rows = [("user.payload", 0, n, datetime(2026, 1, 1, 0, 0, n), None, p, m, t) for n, m, p, t in portion]
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(f"{base}/msg_log.parquet")
        table = plan.user_log_to_table(spark, base, root=f"{base}/out").collect()
        assert [(r.id, r.username, r.birthday) for r in table] == [(1, "new", None)]
    assert spark.read.schema(plan.USER_RECORD_SCHEMA).parquet(f"{base}/out/records").count() == 4
    bad = read_current(spark, f"{base}/out/quarantine").collect()
    assert [(r.part_no, r.offset, r.payload) for r in bad] == [(0, 3, '{"id": 2')]


def test_published_counts_replace_older_ones(spark, scratch):
    log = os.path.join(scratch, "published")
    plan.publish_counts_to_log(spark, SF, log_root=log)
    again = plan.publish_counts_to_log(spark, SF, log_root=log)
    assert spark.read.parquet(log).count() == 2 * again.count()


def test_kafka_records_pass_the_committed_view(spark):
    kafka = spark.createDataFrame(
        [("t", 0, 5, datetime(2026, 1, 1), bytearray(b"k"), bytearray(b"v"))],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    assert msglog.visible(msglog.from_kafka(kafka), ["t"]).first().payload == "v"
