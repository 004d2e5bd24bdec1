"""A table function of one's own, called from SQL text that groups and orders its rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from flowtable import session
from flowtable.functions.text import fold_case
from flowtable.tables import read_table


class StretchesOfEqual:
    """Splits the rows of a partition wherever ``same`` changes.

    Takes rows with ``key``, ``id``, ``shown`` and ``same``; nulls are equal to each other.  Gives a
    row for each stretch: the ``key``, the stretch's number, the ``shown`` value and ``id`` of its
    first row, the ``id`` of its last one and how many rows it has.  Only the current stretch is
    kept between rows.
    """

    def __init__(self):
        self.number, self.stretch, self.same = 0, None, None

    def eval(self, row: Row) -> Iterator[tuple]:
        if self.stretch is not None and row["same"] == self.same:
            self.stretch = (*self.stretch[:4], row["id"], self.stretch[5] + 1)
            return
        if self.stretch is not None:
            yield self.stretch
        self.number, self.same = self.number + 1, row["same"]
        self.stretch = (row["key"], self.number, row["shown"], row["id"], row["id"], 1)

    def terminate(self) -> Iterator[tuple]:
        if self.stretch is not None:
            yield self.stretch


def register_stretches(spark: SparkSession, name: str = "stretches_of_equal") -> None:
    """Offer :class:`StretchesOfEqual` to SQL text under ``name``."""
    spark.udtf.register(name, udtf(StretchesOfEqual, returnType="key string, number bigint, shown string, first_id bigint, last_id bigint, n bigint"))


def login_address_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's stays at one address: runs of logins whose addresses differ in case at most."""
    session.configure(spark)
    register_stretches(spark)
    logins = read_table(spark, base_dir, "logins").select("login_id", "user_id", "address").dropDuplicates(["login_id"])
    rows = logins.select(F.col("user_id").alias("key"), F.col("login_id").alias("id"), F.col("address").alias("shown"),
                         fold_case(F.col("address")).alias("same"))
    return spark.sql("""
        SELECT key AS user_id, number AS stay_no, shown AS address, first_id AS first_login, last_id AS last_login, n AS logins
        FROM stretches_of_equal(TABLE(SELECT * FROM {rows}) PARTITION BY key ORDER BY id)""", rows=rows)


LOGIN_ADDRESS_STAYS_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, address FROM logins),
c AS (SELECT *, coalesce(lower(address) IS DISTINCT FROM lag(lower(address)) OVER w OR row_number() OVER w = 1, true) AS fresh
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_id)),
s AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY login_id) AS stay_no FROM c)
SELECT user_id, stay_no::BIGINT AS stay_no, arg_min(struct_pack(a := address), login_id).a AS address, min(login_id) AS first_login,
       max(login_id) AS last_login, count(*)::BIGINT AS logins
FROM s GROUP BY user_id, stay_no
"""
