"""Ready-made jobs over the tables of a folder, one for each operator.

Each takes ``(spark, base_dir)`` and returns a DataFrame with one row for each row of its
table (for searches: for each query and rank).  Vocabulary files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.llm.archives import archive_pages
from flowtable.llm.byte_tokens import encode_bytes
from flowtable.llm.decontamination import benchmark_matches
from flowtable.llm.html_text import extract_text
from flowtable.llm.near_duplicates import near_duplicate_groups
from flowtable.llm.neighbours import nearest_neighbours
from flowtable.llm.phrases import top_phrases
from flowtable.llm.quality import fit_quality, score_quality
from flowtable.llm.sharding import shuffle_into_shards
from flowtable.llm.suffix_tree import score_texts
from flowtable.llm.tokens import count_tokens, encode_texts
from flowtable.tables import read_table

SHARDS = 8
#: A document is predicted to be of good quality from this score on.
GOOD_SCORE = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text; documents without an id are in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their word pairs."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), words=2, percent=80)
    return groups.withColumnRenamed("id", "doc_id")


def document_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary("word_bpe_49k.json"))


def page_capture_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page archived and read back, in order of site.  The pages carry no capture time,
    so all get the same one and a site's captures follow in order of page id."""
    histories = archive_pages(read_table(spark, base_dir, "pages"), datetime(2026, 1, 1, tzinfo=timezone.utc))
    return histories.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                            "url_key", "captured_at", "archive", "offset")


def document_benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words shared with benchmark items."""
    found = benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "longest")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over eight shards."""
    text = F.coalesce("text", F.lit(""))
    keys = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(keys, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, base_dir, "documents")
    return score_texts(docs, held_out=_fold(F.col("doc_id"), 7) == 2).withColumnRenamed("id", "doc_id")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of every document, learned from the labels of four fifths of them."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = _fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 1,024 tokens."""
    return count_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))


def document_byte_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    return encode_bytes(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def language_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most telling set phrases of each language, among those that occur 100 times."""
    found = top_phrases(read_table(spark, base_dir, "documents"), k=2000, least=100, longest=5)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
