"""Byte-pair merging with a priority queue over a linked list of symbols.

Reads the public ``tokenizer.json`` format: the vocabulary, the ranked merges and the rules
that cut a text into pieces.  :class:`BytePairs` turns pieces into token ids or counts them.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from heapq import heapify, heappop, heappush

import regex
from pyspark import SparkFiles

#: The piece pattern that byte-level files imply when they state none.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value:
    itself where it is printable in Latin-1, else the next unused one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def _pattern(text: str) -> str:
    """``\\s`` as the Unicode property, which leaves out the separators U+001C to U+001F."""
    return text.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")


class BytePairs:
    """One vocabulary file with its merges, normalisation and piece rules."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.steps = [self._step(n) for n in (spec["normalizer"] or {}).get("normalizers", [])]
        rules = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        splits = [_pattern(r["pattern"]["Regex"]) for r in rules if r["type"] == "Split"]
        if any(r["type"] not in ("Split", "ByteLevel") for r in rules) or model["type"] != "BPE" or len(splits) > 1:
            raise ValueError(f"{path}: unsupported tokenizer settings")
        self.pieces = regex.compile(splits[0] if splits else BYTE_LEVEL_PATTERN).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda t: [t]
        end = model["end_of_word_suffix"] or ""
        self.first_ids = [vocabulary[c] for c in byte_characters()]
        self.last_ids = [vocabulary[c + end] for c in byte_characters()]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocabulary[left] << 20 | vocabulary[right], rank)
            self.merged.append(vocabulary[left + right])

    @staticmethod
    def _step(rule: dict):
        if rule["type"] == "Replace":
            return functools.partial(regex.compile(_pattern(rule["pattern"]["Regex"])).sub, rule["content"])
        if rule["type"] == "Lowercase":  # character by character: no final sigma
            return lambda t: t.lower() if "Σ" not in t else "".join(map(str.lower, t))
        if rule["type"] == "NFC":
            return lambda t: unicodedata.normalize("NFC", t)
        raise ValueError(f"unsupported normalizer {rule['type']}")

    def merge(self, piece: str) -> tuple[list[int], int]:
        """The linked symbols of one piece after all merges (-1 where a symbol was merged into
        its left neighbour), and how many merges there were."""
        data = piece.encode()
        ids = [self.first_ids[b] for b in data]
        ids[-1] = self.last_ids[data[-1]]
        ranks, merged, n = self.ranks, self.merged, len(ids)
        queue = [r << 32 | i for i in range(n - 1) if (r := ranks.get(ids[i] << 20 | ids[i + 1])) is not None]
        heapify(queue)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n:
                continue
            new = merged[entry >> 32]
            rank = ranks.get(ids[i] << 20 | ids[j])
            if rank is None or merged[rank] != new:
                continue  # stale: a neighbour has changed since the entry was made
            ids[i], ids[j] = new, -1
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(new << 20 | ids[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := ranks.get(ids[h] << 20 | new)) is not None:
                heappush(queue, rank << 32 | h)
        return ids, merges

    def split(self, text: str):
        """The pieces of a text in order; special strings come as their ids."""
        for part in self.cut(text):
            if part in self.special:
                yield self.special[part]
            elif part:
                for step in self.steps:
                    part = step(part)
                yield from self.pieces(part)


class Remembered(dict):
    """Results of ``make`` by short string key.

    When it holds ``limit`` of them it starts anew, and takes over those of the last
    ``limit`` that are asked for again, so frequent keys stay and memory is bounded.
    """

    def __init__(self, make, limit: int = 250_000, longest: int = 48):
        self.make, self.limit, self.longest = make, limit, longest
        self.earlier: dict = {}

    def __missing__(self, key: str):
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value


@functools.lru_cache(maxsize=2)
def load(name: str) -> BytePairs:
    """The vocabulary file that the driver sent to all workers under ``name``."""
    return BytePairs(SparkFiles.get(name))


def send_file(spark, path: str) -> str:
    """Copy a vocabulary file to every worker of the session; returns the name to load it by."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
