"""The training-data operators against brute force, public libraries and odd rows.

All texts, pages and vectors here are made up for the tests.
"""

import functools
import hashlib
import itertools
import os
import random
import re
import string
import time
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowtable.llm import jobs
from flowtable.llm.archives import archive_pages, merge_runs
from flowtable.llm.components import connected_components
from flowtable.llm.decontamination import benchmark_matches, without_benchmark
from flowtable.llm.html_text import extract_text, main_text
from flowtable.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from flowtable.llm.neighbours import hilbert_keys, nearest_neighbours
from flowtable.llm.quality import fit_quality, score_quality
from flowtable.llm.sharding import permuted, shuffle_into_shards
from flowtable.llm.suffix_tree import group_runs, score_texts
from flowtable.llm.tokens import count_tokens, encode_texts
from flowtable.tables import read_table
from tests.conftest import ODD, SF, SMALL

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
VOCABULARY = "the of and to in a is that it for on was with as be by at are this from river stone cloud".split()


def prose(rng, words):
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", ".", "ly"]) for _ in range(words))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


def docs_of(spark, texts):
    """Rows of texts, with a column that has the name of an operator's own."""
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = [None, "", " \t\n", "one", "One", "two words", "é", "x" * 5000]
    base = [prose(rng, n) for n in (30, 60, 200, 800)]
    out += base + base  # exact copies
    out += [edited(rng, b, c) for b, c in itertools.product(base, (1, 2, 3, 4, 6, 10, 20, 60)) for _ in range(3)]
    return out


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_groups_match_all_pairs(spark, texts, words):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(group, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {r["id"]: tuple(r)[1:] for r in near_duplicate_groups(docs_of(spark, texts), words=words).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_meet_in_crowded_buckets(spark):
    """Pairs of similar selections from the same words: most buckets they share are led by others."""
    rng = random.Random(11)
    texts = []
    for _ in range(200):
        words = rng.sample([f"w{i}" for i in range(200)], 200)
        texts += [" ".join(words[:156]), " ".join(words[14:170])]
    groups = {r["id"]: r["component_id"] for r in near_duplicate_groups(docs_of(spark, texts), words=1).collect()}
    assert groups == {i: i - i % 2 for i in range(len(texts))}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b = prose(rng, 100), prose(rng, 100)
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (3, "other words"), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("mine"))
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert Counter((r[0], r[1]) for r in kept.collect()) == Counter(
        [(None, a), (3, b), (3, "other words"), (4, None), (5, "")])
    assert without_near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200}


def test_benchmark_matches_match_a_scan(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (40, 12, 10, 4, 1)] + ["", None]
    texts = [None, "", "Zebra", *(prose(rng, 60) for _ in range(20))]
    texts += [f"{prose(rng, 9)} start {i.upper()}! {prose(rng, 9)}" for i in items if i] + [items[0][20:160]]
    texts.append(" ".join(items[0].split()[5:20] + items[0].split()[10:40]))  # neighbouring hits of two passages
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = []
    for t in texts:
        words, hits, found, longest = split(t), set(), set(), []
        for i, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hits.update(range(k, k + size))
                    found.add(str(i))
                    for at in range(len(item) - size + 1):
                        same = sum(1 for _ in itertools.takewhile(lambda ab: ab[0] == ab[1], zip(words[k:], item[at:])))
                        longest += [(-same, k, str(i), at)] if same >= size else []
        best = min(longest, default=None)
        want.append((len(words), sorted(hits), sorted(found), best and (best[1], -best[0], *best[2:])))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = docs_of(spark, texts)
    for block in (20000, 2):
        got = benchmark_matches(docs, bench, block_items=block).orderBy("id").collect()
        assert [(r["n_words"], r["hits"], r["items"], r["longest"] and tuple(r["longest"])) for r in got] == want
    clean = without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == [t for t, w in zip(texts, want) if not w[1]]
    assert benchmark_matches(docs, bench.limit(0)).where("size(hits) > 0").count() == 0


def test_many_items_that_share_a_passage(spark):
    """Places and items are never listed in pairs: here, these would be 40 million."""
    opening = " ".join(f"w{i}" for i in range(15))
    items = spark.createDataFrame([(i, f"{opening} own{i}") for i in range(8000)], "item_id long, text string")
    row = benchmark_matches(docs_of(spark, [f"{opening} own77 " + f"{opening} " * 1000]), items).first()
    assert len(row["hits"]) == 15016 and len(row["items"]) == 8000 and tuple(row["longest"]) == (0, 16, "77", 0)


def test_benchmark_items_without_an_id_match(spark):
    text = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, text), ("a", None)], "item_id string, text string")
    docs = docs_of(spark, [f"so {text} so", "other words"]).withColumns({"_": F.lit(1), "row": F.lit(2), "a.b": F.lit(3)})
    got = {r["id"]: (r["hits"], r["items"]) for r in benchmark_matches(docs, items).collect()}
    assert got == {0: (list(range(1, 11)), []), 1: ([], [])}
    assert [tuple(r) for r in without_benchmark(docs, items).collect()] == [(1, "other words", 0.5, 1, 2, 3)]


def test_tokens_match_the_public_library(spark):
    rng = random.Random(3)
    bits = ["a", "The", "'s", "'LL", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "é", "ΟΔΟΣ", "İ", "1", "٣",
            "...", "😀", "中文", "<|endoftext|>", "<|startoftext|>", "​", "\x00"]
    texts = [None, "", "ab" * 3000] + ["".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(3000)]
    docs = docs_of(spark, texts)
    words, pieces = (Tokenizer.from_file(jobs.vocabulary(f)) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    got = encode_texts(docs, jobs.vocabulary("word_bpe_49k.json"), ids=True).orderBy("doc_id").collect()
    counts = count_tokens(docs, jobs.vocabulary("byte_bpe_50k.json")).orderBy("doc_id").collect()
    for text, row, count in zip(texts, got, counts):
        ids = words.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(words.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert count["n_tokens"] == len(pieces.encode(text or "", add_special_tokens=False).ids)
        assert count["n_bytes"] == len((text or "").encode()) and count["over_limit"] == (count["n_tokens"] > 1024)


def test_main_text_rules(spark):
    page = """<html><head><title>No</title><script>"<p>no</p>"</script></head><body><nav><a href=x>Home</a></nav>
        <article><h1><a href=x>A &amp; B</a></h1><p>First&nbsp;of <b>all</b>
        words.<p>Short.</p><aside>no</aside><div class="user comments"><p>I think so.</p></div></article>
        <div>Much later.</div><footer>&copy; no</footer>"""
    assert main_text(page) == "A & B\nFirst of all words.\nShort."
    plain = """<div id=menu><a href=a>One</a></div><h2>On rivers</h2><p>It is the longest of the rivers that we have in
        this part of the world, and it was named for the stones that are in it.</p><p>It ends here.</p>
        <div class=sidebar>It was the best of all the things that we have.</div><p>Terms</p>"""
    assert main_text(plain).split("\n")[0] == "On rivers" and main_text(plain).split("\n")[-1] == "It ends here."
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "<article>x<!-- "), (5, page)], "page_id long, html string")
    rows = extract_text(pages.withColumn("text", F.lit("old"))).orderBy("page_id").collect()
    assert [(r["text"], r["n_chars"]) for r in rows[:4]] == [("", 0), ("", 0), ("", 0), ("x", 1)]


def test_main_text_beside_a_small_article_and_in_other_languages():
    story = "It was the longest of the rivers that we have in this part of the world, and it is named for the stones in it."
    teaser = "<article><h3><a href=x>Next</a></h3><p>More of this.</p></article>"
    page = f"<div><a href=a>Home</a></div><div><h1>Rivers</h1><p>{story}</p><p>{story}</p></div>{teaser}<footer>Terms</footer>"
    assert main_text(page).startswith(f"Rivers\n{story}\n{story}")
    russian = " ".join(["Река берёт начало в горах и течёт на север через всю страну"] * 4)
    page = f"<ul><li><a href=a>Главная</a><li><a href=b>Новости</a></ul><h1>Река</h1><p>{russian}.</p><div class=footer>Все права</div>"
    assert main_text(page) == f"Река\n{russian}."


def test_archives_keep_every_capture(spark):
    long, other = "é\r\n\r\nWARC/1.1\r\n" * 100_000, "y" * 1000
    rows = [(1, "http://a.b/x", long), (2, None, long), (9, "http://a.b/x", long), (3, "bad\r\nurl", "short"), (4, "http://c.b", "short"),
            (5, "http://a.b", None), (7, "http://a.b", "\r\n"), (8, "http://a.b", "WARC/1.1\n\r"), (None, "http://a.b", other), (6, "http://a.b", other), (6, "http://a.b", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = archive_pages(pages, datetime(2026, 1, 1), records_per_file=3).collect()
    first = {long: 9, other: 6}
    want = Counter()
    for page, _, html in rows:
        data, revisit = (html or "").encode(), html in first and page != first[html]
        want[page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got) == want
    keys = [(r["url_key"], r["captured_at"], r["page_id"] or 0) for r in got]
    assert keys == sorted(keys)
    assert archive_pages(pages.limit(0), datetime(2026, 1, 1)).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(5)
    for _ in range(200):
        runs = [sorted(rng.choices(range(30), k=rng.randrange(8))) for _ in range(rng.randrange(9))]
        assert list(merge_runs(runs, lambda x: x)) == sorted(itertools.chain(*runs))


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((3000, 12)).round(1)
    x[100:400] = x[100]  # many ties
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (5004, [1.0]), (None, [1.0] * 12)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in
           nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=7, block_queries=100).collect()}
    want = {}
    for q in range(0, 3000, 20):
        scores = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:7]
        want |= {(q, r + 1): i for r, i in enumerate(order)}
    assert got == want
    again = df.unionAll(df).unionAll(df.where("vec_id % 3 = 0"))  # repeated rows take no places
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in
            nearest_neighbours(again, again.where("vec_id % 20 = 0"), k=7, block_queries=100).collect()} == want
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df.where("vec_id < 3"), df.where("vec_id < 3")).count() == 6


def test_neighbours_of_long_vectors(spark):
    x = np.random.default_rng(8).standard_normal((1000, 12)) * 1e6
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_neighbours(df, df.where("vec_id < 100"), k=7).collect()}
    scores = x[:100] @ x.T
    np.fill_diagonal(scores, -np.inf)
    assert got == {(q, r + 1): i for q in range(100) for r, i in enumerate(np.argsort(-scores[q])[:7].tolist())}


def test_shards_are_even_and_repeatable(spark):
    for n in (1, 2, 5, 8, 99, 1000):
        places = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), 3).alias("p")).collect()
        assert sorted(r["p"] for r in places) == list(range(n))
    start, total = time.monotonic(), 10 ** 12 + 1  # of so many rows, each costs as little as of a few
    far = spark.range(20_000).select(permuted(F.col("id"), F.lit(total).cast("long"), 3).alias("p"))
    assert far.where(f"p BETWEEN 0 AND {total - 1}").distinct().count() == 20_000 and time.monotonic() - start < 20
    rows = spark.createDataFrame([(i,) for i in range(500)] + [(7,)] * 300 + [(None,)] * 9, "id long").withColumn("slot", F.lit("mine"))
    got = [sorted(map(tuple, shuffle_into_shards(rows.repartition(k), 8).collect()), key=str) for k in (1, 5)]
    assert got[0] == got[1]
    shards = [sorted(s for _, h, s in got[0] if h == shard) for shard in range(8)]
    assert all(s == list(range(len(s))) for s in shards) and {len(s) for s in shards} == {101, 102}
    assert shuffle_into_shards(rows.limit(0), 8).count() == 0


def test_suffix_tree_beats_word_shares_on_new_texts(spark):
    rng = random.Random(7)
    follow = {w: rng.choices(VOCABULARY, k=3) for w in VOCABULARY}
    texts = [None, ""]
    for _ in range(400):
        words = [rng.choice(VOCABULARY)]
        while len(words) < 50:
            words.append(rng.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    rows = score_texts(docs_of(spark, texts), F.col("doc_id") % 7 == 2).collect()
    train = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*(t or "").split(), None])
    room = sum(train.values()) + len(train) + 1
    for r in rows:
        words = [*(texts[r["id"]] or "").split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in train for w in words), sum(train.values()))
        assert r["base_score"] == pytest.approx(sum(np.log10((train[w] + 1) / room) for w in words))
        assert len(words) < 50 or r["score"] > r["base_score"] + 5
    assert score_texts(docs_of(spark, ["a b"]), F.lit(True)).first()["n_known"] == 0


def chances_by_definition(train, least, divergence=0.01, prior=5, depth=2):
    """The chance of a word after a context under a tree of nested dictionaries."""
    runs = Counter()
    for words in train:
        row = ["<end>", *words, "<end>"]
        for size in range(1, depth + 2):
            runs.update(tuple(row[i - size + 1:i + 1]) for i in range(max(1, size - 1), len(row)))
    tokens, distinct = (f(n for r, n in runs.items() if len(r) == 1) for f in (sum, lambda n: len(list(n))))
    after = {}
    for run, n in runs.items():
        if len(run) > 1 and n >= least:
            after.setdefault(run[:-1], {})[run[-1]] = n

    def chance(context, word):
        if not context:
            return (runs[word,] + 1) / (tokens + distinct + 1)
        shorter, total, follow = chance(context[1:], word), runs[context], after.get(context, {})
        gain = sum(n * np.log(n / total / chance(context[1:], w)) for w, n in follow.items())
        if not follow or gain < divergence * total:
            return shorter
        spare = max(total - sum(follow.values()), 0) + prior
        return (follow.get(word, 0) + spare * shorter) / (spare + sum(follow.values()))

    return functools.cache(chance)


@pytest.mark.parametrize("at_hand", [1 << 20, 30, 0])
def test_suffix_tree_scores_match_their_definition(spark, at_hand):
    rng = random.Random(9)
    follow = {w: rng.choices(VOCABULARY, k=4) for w in VOCABULARY}
    texts = [None, "", "The", "unheard"]
    for i in range(150):
        words = [rng.choice(VOCABULARY)]
        while len(words) < 30:
            words.append(rng.choice(follow[words[-1]] if words[-1] in follow and rng.random() < 0.8 else VOCABULARY + [f"x{i}"]))
        texts.append(" ".join(words))
    split = [(t or "").lower().split() for t in texts]
    chance = chances_by_definition([w for i, w in enumerate(split) if i % 7 != 2], least=6)
    docs = docs_of(spark, texts)
    for row in score_texts(docs, F.col("doc_id") % 7 == 2, least=6, at_hand=at_hand).collect():
        words = ["<end>", *split[row["id"]], "<end>"]
        want = sum(np.log10(chance(tuple(words[max(i - 2, 0):i]), words[i])) for i in range(1, len(words)))
        assert row["score"] == pytest.approx(want), texts[row["id"]]
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_each_context_is_sent_once_with_all_its_suffixes():
    rng = np.random.default_rng(3)
    context, suffix = rng.integers(0, 20, 5000).astype(np.uint64), rng.integers(0, 1 << 64, 50, np.uint64)[rng.integers(0, 50, 5000)]
    rows = group_runs(np.array([7], np.uint64), context, suffix).to_pylist()
    assert Counter(r["context"] for r in rows if r["context"] != 7) == dict.fromkeys(set(range(20)) - {7}, 1)
    parts = [{s % (1 << 64) >> 58 for s in r["suffix"]} for r in rows if r["context"] == 7]
    assert len(parts) > 20 and all(len(p) == 1 for p in parts)
    got = {(r["context"], s % (1 << 64)): n for r in rows for s, n in zip(r["suffix"], r["n"], strict=True)}
    assert got == Counter(zip(context.tolist(), suffix.tolist()))
    assert len(group_runs(context[:0], context[:0], suffix[:0])) == 0


def test_quality_of_documents_kept_from_training(spark):
    docs, labels = (read_table(spark, SF, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 5 <> 0"))
    scored = score_quality(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id")
    right, rows = scored.agg(F.sum(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right / rows > 0.95
    one_kind = fit_quality(docs, labels.where("quality = 1"))
    odd = score_quality(docs_of(spark, [None, "", "text"]), one_kind)
    assert odd.columns == ["doc_id", "text", "score"] and odd.select("score").distinct().count() == 1


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_pipeline_keeps_columns_until_the_last_stage(spark, folder):
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).where("size(token_ids) <> n_tokens").count() == 0


def test_pipeline_stages_leave_clashing_columns_alone(spark):
    docs = read_table(spark, SMALL, "documents").select(
        F.lit("s").alias("score"), "doc_id", F.lit(1).alias("_row"), "text", F.lit(2).alias("_"), F.lit(3).alias("others"), F.lit(4).alias("a.b"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, SMALL)
        assert kept.columns == docs.columns
        assert kept.drop("doc_id", "text").distinct().collect() == [("s", 1, 2, 3, 4)]


def test_jobs_return_a_row_for_every_row(spark):
    for job, table in ((jobs.page_main_text, "pages"), (jobs.page_capture_histories, "pages"), (jobs.document_shards, "documents"),
                       (jobs.document_benchmark_overlap, "documents"), (jobs.document_quality_scores, "documents"),
                       (jobs.document_language_scores, "documents"), (jobs.document_token_counts, "documents"),
                       (jobs.document_token_round_trip, "documents"), (jobs.document_duplicate_groups, "documents")):
        assert job(spark, ODD).count() == read_table(spark, ODD, table).count(), job.__name__
    assert os.path.basename(jobs.vocabulary("x.json")) == "x.json"
