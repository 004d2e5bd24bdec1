"""Jobs over a partitioned message log: payload decoding, retry de-duplication,
committed-only reads, relays, keyed count publishing, and wide-column scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.text import space_pieces
from flowtable.operators import words
from flowtable.sinks import tables
from flowtable.sources import msglog
from flowtable.streaming.delivery import LOG_SCHEMA
from flowtable.tables import read_table, stream_table

TEXT_TOPIC = "lines.raw"
USER_TOPIC = "user.payload"
DEFAULT_OUTPUT_TOPIC = "word-counts"
ALL_TOPICS = [TEXT_TOPIC, USER_TOPIC]
WIDE_FAMILY = "cf1"
WIDE_COLUMNS = ["name", "age", "sex"]

# ISO-8601 instant: date, 'T', time with optional fraction, and a zone designator.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)(?![\s\S])"

IDEMPOTENT_DEDUP_SQL = """
SELECT msg_id, topic, part_no, "offset", payload FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY log_ts, part_no, "offset") AS rn FROM msg_log)
WHERE rn = 1
"""

ATOMIC_PUBLISH_SQL = """
SELECT topic, part_no, "offset", msg_id, payload FROM msg_log
WHERE topic = 'user.payload' AND (txn_outcome IS NULL OR txn_outcome <> 'abort')
"""

LOG_INGEST_SQL = """
SELECT msg_key AS key, payload AS value, topic, part_no AS partition, "offset",
       epoch_us(log_ts) // 1000 AS timestamp
FROM msg_log WHERE txn_outcome IS NULL OR txn_outcome <> 'abort'
"""

MESSAGE_RELAY_SQL = """
SELECT part_no AS src_part_no, "offset" AS src_offset, msg_key AS key, payload AS value
FROM msg_log WHERE topic = 'user.payload' AND (txn_outcome IS NULL OR txn_outcome <> 'abort')
"""

USER_TABLE_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY log_ts, part_no, "offset") AS copy FROM msg_log
    WHERE topic = 'user.payload' AND (txn_outcome IS NULL OR txn_outcome <> 'abort'))
  WHERE copy = 1),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM f),
v AS (
  SELECT TRY_CAST(doc->>'id' AS INTEGER) AS id, doc->>'username' AS username, (doc->>'birthday')::TIMESTAMPTZ AS birthday,
         log_ts, part_no, "offset"
  FROM j WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(doc->>'id' AS INTEGER) IS NOT NULL
    AND coalesce(json_type(doc, '$.username'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.birthday'), 'NULL') IN ('VARCHAR', 'NULL'))
SELECT id, username, birthday, log_ts AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, part_no DESC, "offset" DESC) AS place FROM v)
WHERE place = 1
"""

PUBLISH_COUNTS_SQL = """
SELECT word AS key, count(*)::VARCHAR AS value, 'word-counts' AS topic
FROM (SELECT unnest(string_split(lower(payload), ' ')) AS word FROM msg_log WHERE topic = 'lines.raw')
WHERE word <> ''
GROUP BY word
"""


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, base_dir, "msg_log")


def decode_user_payloads(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``valid, id, username, birthday`` decoded from JSON object payloads.

    Valid: one JSON object whose ``id`` is a JSON integer within 32-bit range, whose
    ``username`` is a string or null, and whose ``birthday`` is null or ISO-8601 instant
    text; missing members count as null and unknown members are ignored.  Parsing uses the
    variant type, so JSON types are checked without a Python round trip.
    """
    # The parser stops after one value; text behind it breaks the payload as a list's or object's member.
    whole = F.expr(f"try_parse_json('[' || {payload_col} || ']') IS NOT NULL AND "
                   f"try_parse_json('{{\"a\":' || {payload_col} || '}}') IS NOT NULL")
    is_object = whole & F.coalesce(
        F.expr(f"schema_of_variant(try_parse_json({payload_col}))").startswith("OBJECT<"), F.lit(False))

    def kind(path: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(try_parse_json({payload_col}), '{path}'))")

    id_int = F.expr(f"try_variant_get(try_parse_json({payload_col}), '$.id', 'int')")
    id_ok = (kind("$.id") == "BIGINT") & id_int.isNotNull()
    name_kind = kind("$.username")
    name_ok = name_kind.isNull() | name_kind.isin("STRING", "VOID")
    birth_kind = kind("$.birthday")
    birth_text = F.expr(f"try_variant_get(try_parse_json({payload_col}), '$.birthday', 'string')")
    birth_ts = F.when(birth_text.rlike(INSTANT_PATTERN), birth_text.try_cast("timestamp"))
    birth_ok = birth_kind.isNull() | (birth_kind == "VOID") | ((birth_kind == "STRING") & birth_ts.isNotNull())
    valid = F.coalesce(is_object & id_ok & name_ok & birth_ok, F.lit(False))
    return records.select(
        "*", valid.alias("valid"),
        F.when(valid, id_int).alias("id"),
        F.when(valid, F.expr(f"try_variant_get(try_parse_json({payload_col}), '$.username', 'string')"))
        .alias("username"),
        F.when(valid, birth_ts).alias("birthday"))


def user_payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode user payloads; valid records go to a typed table and invalid payloads are
    quarantined with their offsets.  Returns the decoding of every record."""
    out = session.work_dir(spark, "user_payloads")
    recs = _log(spark, base_dir).where(F.col("topic") == USER_TOPIC).select("part_no", "offset", "payload")
    decoded = decode_user_payloads(recs)
    decoded.write.parquet(f"{out}/decoded")
    table = spark.read.parquet(f"{out}/decoded")
    table.where("valid").select("part_no", "offset", "id", "username", "birthday").write.parquet(f"{out}/users")
    table.where("NOT valid").select("part_no", "offset", "payload").write.parquet(f"{out}/quarantine")
    return table.select("part_no", "offset", "valid", "id", "username", "birthday")


USER_RECORD_SCHEMA = ("msg_id string, log_ts timestamp, part_no int, offset bigint, payload string, valid boolean, "
                      "id int, username string, birthday timestamp")


def newest_users(records: DataFrame) -> DataFrame:
    """Per user id, the newest valid record among decoded user records.

    Retries are dropped first: of the records that share a message id, only the earliest counts,
    so a late retry never brings an older record back.
    """
    place = F.struct("log_ts", "part_no", "offset")
    first = records.groupBy("msg_id").agg(
        F.min_by(F.struct("log_ts", "part_no", "offset", "valid", "id", "username", "birthday"), place).alias("r")).select("r.*")
    newest = first.where("valid").groupBy("id").agg(F.max_by(F.struct("username", "birthday", "log_ts"), place).alias("r"))
    return newest.select("id", "r.username", "r.birthday", F.col("r.log_ts").alias("updated_at"))


def user_log_to_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The current user table, built from the committed user records of the message log.

    A stream decodes every record once and appends it to ``<root>/records``; its checkpoint
    holds what has been consumed, so a run with the ``root`` of an earlier one reads only what
    is new.  Invalid payloads are then listed with their offsets in ``<root>/quarantine`` and
    the newest record per user in ``<root>/users``, each as a new version.
    """
    session.configure(spark)
    root = root or session.work_dir(spark, "user_table")
    log = msglog.visible(stream_table(spark, base_dir, "msg_log", LOG_SCHEMA), [USER_TOPIC])
    decoded = decode_user_payloads(log.select("msg_id", "log_ts", "part_no", "offset", "payload"))
    (decoded.writeStream.format("parquet").option("path", f"{root}/records")
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    records = spark.read.schema(USER_RECORD_SCHEMA).parquet(f"{root}/records")
    tables.write_version(records.where("NOT valid").select("part_no", "offset", "payload"), f"{root}/quarantine")
    tables.write_version(newest_users(records), f"{root}/users")
    return tables.read_current(spark, f"{root}/users")


def first_copies(log: DataFrame) -> DataFrame:
    """One record per message id: the copy with the earliest (log_ts, part_no, offset)."""
    best = log.groupBy("msg_id").agg(
        F.min_by(F.struct("topic", "part_no", "offset", "payload"),
                 F.struct("log_ts", "part_no", "offset")).alias("_r"))
    return best.select("msg_id", "_r.topic", "_r.part_no", "_r.offset", "_r.payload")


def idempotent_publish_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message id delivered once, retries removed."""
    return first_copies(_log(spark, base_dir))


def atomic_batch_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a committed-only reader sees of the transactional topic."""
    recs = msglog.visible(_log(spark, base_dir), [USER_TOPIC], msglog.READ_COMMITTED)
    return recs.select("topic", "part_no", "offset", "msg_id", "payload")


def log_ingest_with_metadata(spark: SparkSession, base_dir: str, topics: list[str] | None = None,
                             isolation: str = msglog.READ_COMMITTED) -> DataFrame:
    """Every visible record of the chosen topics with its metadata."""
    recs = msglog.visible(_log(spark, base_dir), topics or ALL_TOPICS, isolation)
    return msglog.as_records(recs)


def message_relay_exactly_once(spark: SparkSession, base_dir: str, source_topic: str = USER_TOPIC,
                               isolation: str = msglog.READ_COMMITTED) -> DataFrame:
    """The records a relay republishes from ``source_topic``: key and value unchanged,
    with their source partition and offset (the relay's idempotence key)."""
    recs = msglog.visible(_log(spark, base_dir), [source_topic], isolation)
    return recs.select(F.col("part_no").alias("src_part_no"), F.col("offset").alias("src_offset"),
                       F.col("msg_key").alias("key"), F.col("payload").alias("value"))


def keyed_counts(counts: DataFrame, topic: str) -> DataFrame:
    """Word counts as keyed records of an output topic: key = word, value = decimal text."""
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"),
                         F.lit(topic).alias("topic"))


def publish_counts_to_log(spark: SparkSession, base_dir: str, topic: str = DEFAULT_OUTPUT_TOPIC,
                          log_root: str | None = None) -> DataFrame:
    """Publish the text topic's word counts as keyed records of ``topic``.

    The records are appended to the log folder ``log_root``, a table of keys, values and topics
    (for a Kafka topic, hand :func:`keyed_counts` to :func:`flowtable.sinks.kafka.write_kafka`).
    Returns what a reader of the topic then finds: the last published value of every key.
    """
    log_root = log_root or session.work_dir(spark, "published_counts")
    lines = _log(spark, base_dir).where(F.col("topic") == TEXT_TOPIC).select("payload")
    counts = words.word_count(lines, "payload", lambda c: space_pieces(c, lowercase=True))
    keyed_counts(counts, topic).withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(log_root)
    published = spark.read.parquet(log_root).where(F.col("topic") == topic)
    return published.groupBy("key").agg(F.max_by("value", "published_at").alias("value")).select(
        "key", "value", F.lit(topic).alias("topic"))


def wide_column_scan(spark: SparkSession, base_dir: str, family: str = WIDE_FAMILY,
                     columns: list[str] | None = None) -> DataFrame:
    """One row of text values per row key for the chosen columns of one family.

    Per (row key, column) the cell with the greatest version wins, even a null one; values
    are decoded as UTF-8 with invalid sequences replaced by U+FFFD.
    """
    session.configure(spark)
    columns = columns or WIDE_COLUMNS
    cells = read_table(spark, base_dir, "wide_cells").where(
        (F.col("family") == family) & F.col("qualifier").isin(columns))
    latest = cells.groupBy("row_key", "qualifier").agg(
        F.max_by("cell_value", "version").alias("_v"))
    text = latest.withColumn("_t", F.expr("make_valid_utf8(cast(_v AS STRING))"))
    return text.groupBy("row_key").pivot("qualifier", columns).agg(F.first("_t")).select(
        "row_key", *columns)
