"""From raw documents to token ids: a corpus pipeline of four stages.

Low-quality documents go first, then near-duplicates, then documents that share passages
with benchmarks; what is left is tokenized.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.llm.decontamination import without_benchmark
from flowtable.llm.jobs import GOOD_SCORE, vocabulary
from flowtable.llm.near_duplicates import without_near_duplicates
from flowtable.llm.quality import fit_quality, score_quality
from flowtable.llm.scratch import saved
from flowtable.llm.tokens import encode_texts
from flowtable.tables import read_table


def all_columns_stay(stage: Callable) -> Callable:
    """Carry the columns that ``stage`` doesn't read through it as one, so that none clashes
    with a name that it uses itself."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
        carried = F.struct(F.lit(True).alias("row"), *[F.col(f"`{c}`").alias(place) for c, place in others.items()])
        kept = stage(spark, docs.select("doc_id", "text", carried.alias("others")), sf_dir)
        return kept.select([F.col("others")[others[c]].alias(c) if c in others else c for c in docs.columns])
    return run


@all_columns_stay
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score low, by a model learned from the labelled ones."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(f"score >= {GOOD_SCORE}").select(docs.columns)


@all_columns_stay
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return without_near_duplicates(docs)


@all_columns_stay
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words with a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and digests that prove the round trip."""
    return encode_texts(docs, vocabulary("word_bpe_49k.json"), ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
