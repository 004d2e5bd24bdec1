"""Byte-level tokens, periodic runs and set phrases against a public library and plain Python.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import tiktoken

from flowtable.llm import jobs
from flowtable.llm.byte_tokens import ByteVocabulary, encode_bytes
from flowtable.llm.phrases import top_phrases
from flowtable.llm.repetition import collapse_runs, periodic_runs, repetition_report
from flowtable.tables import read_table
from tests.conftest import ODD, SMALL

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def docs_of(spark, texts):
    """Rows of texts, with columns that have the names of the operators' own."""
    schema = "doc_id long, text string, lang string, runs string, n long, `_` int"
    return spark.createDataFrame([(i, t, ("en", "fr", None)[i % 3], "mine", 1, 2) for i, t in enumerate(texts)], schema)


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_byte_tokens_match_the_public_library(spark):
    path = jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteVocabulary(path).ranks, special_tokens={})
    rng = random.Random(1)
    bits = ["a", "the", "ing", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "ß", "中国", "ال", "Ж", "'s", "'LL", "12", "!?", "😀", "\x00",
            "<|endoftext|>"]
    texts = [None, "", " ", "ab" * 500_000, "word " * 300_000]
    texts += ["".join(rng.choices(bits, k=rng.randrange(20))) for _ in range(3000)]
    texts += ["".join(rng.choices("eeaainrtlsbc", k=rng.randrange(60))) for _ in range(1000)]
    texts += texts[-5:]  # repeated rows
    rows = encode_bytes(docs_of(spark, texts), path, ids=True).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        ids = library.encode_ordinary(text or "")
        assert row["token_ids"] == ids and row["n_tokens"] == len(ids) and row["runs"] == "mine"
        assert row["ids_sha256"] == sha(",".join(map(str, ids))) and row["decoded_sha256"] == sha(text or "")
    assert encode_bytes(docs_of(spark, texts).limit(0), path).count() == 0


def runs_of(words, least=6):
    """Every run by comparing all words at every distance."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_match_a_full_search():
    rng = random.Random(2)
    for _ in range(60):
        texts = []
        for size in (0, 1, 5, 40, 150, 500):
            words = []
            while len(words) < size:
                part = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([1, 2, 5, 8, 9, 16, 17, 31, 32, 33, 64, 70]))]
                words += (part * 7)[:int(len(part) * rng.choice([1, 1, 2, 3.5, 4, 4.3, 6]))]
            texts.append(words)
        assert periodic_runs([np.array(t, np.int64) for t in texts]) == list(map(runs_of, texts))


def test_repetition_report_states_runs_and_remaining_text(spark):
    rng = random.Random(3)
    line = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "ha ha ha ha ha", "so ha ha\tha ha ha ha so", "x " * 400_000, " ".join(line * 5 + ["end"]),
             "a b " * 4 + "c d e " * 4, "A a A a A a A a"]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(50)]
    rows = repetition_report(docs_of(spark, texts)).orderBy("doc_id").collect()
    for i, (text, row) in enumerate(zip(texts, rows)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 400_000, 1)] if i == 5 else [(0, 15_000, 3000)] if i == 6 else runs_of(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
        left = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert tuple(row) == (i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                              sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(left)))
    found = collapse_runs(docs_of(spark, texts))
    assert found.columns == ["doc_id", "lang", "n", "_", "runs", "collapsed"]
    assert found.where("doc_id = 4").first()["collapsed"] == "so ha so"
    assert repetition_report(docs_of(spark, texts).limit(0)).count() == 0


def phrases_of(rows, least, longest, k):
    """Counts, scores and ranks by plain dictionaries."""
    seen, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                seen.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, counts in seen.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if a >= frequent[p[i:i + size]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (counts[p[:c]] * counts[p[c:]]), c) for c in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:k])]
    return sorted(out)


COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("least,longest,k", [(2, 5, 2000), (3, 3, 10), (1, 2, 50)])
def test_phrases_match_plain_counts(spark, least, longest, k):
    rng = random.Random(4)
    words = ["new", "York", "city", "the", "é", "of", "and", "\xa0", "x" * 70]
    texts = [None, "", ".", " , ", "the " * 200, "a" * 100_000]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += texts[-20:]  # repeated rows
    docs = docs_of(spark, texts).repartition(5)
    got = top_phrases(docs, k=k, least=least, longest=longest).select(*COLUMNS)
    assert sorted(map(tuple, got.collect())) == phrases_of([(r["lang"], r["text"]) for r in docs.collect()], least, longest, k)


def test_phrases_of_an_empty_table(spark):
    assert top_phrases(docs_of(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("folder", [ODD, SMALL])
def test_ready_made_jobs_return_every_column_right(spark, folder):
    docs = [(r["doc_id"], r["text"], r["lang"]) for r in read_table(spark, folder, "documents").collect()]
    got = jobs.language_phrases(spark, folder)
    assert got.columns == COLUMNS and sorted(map(tuple, got.collect())) == phrases_of([(d[2], d[1]) for d in docs], 100, 5, 2000)
    path = jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteVocabulary(path).ranks, special_tokens={})
    tokens = {r["doc_id"]: tuple(r)[1:] for r in jobs.document_byte_token_round_trip(spark, folder).collect()}
    for doc_id, text, _ in docs:
        ids = library.encode_ordinary(text or "")
        assert tokens[doc_id] == (len(ids), sha(",".join(map(str, ids))), sha(text or ""))
