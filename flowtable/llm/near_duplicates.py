"""Near-duplicate documents by compressed MinHash registers, banding and exact checks.

A document is the set of its word shingles.  Each of its registers keeps the smallest hash
value of the set under one hash function, compressed to a count of leading zeros and the
mantissa bits that follow.  Equal bands of registers propose pairs, the registers' Jaccard
estimate (corrected for registers that are equal by accident) drops hopeless ones, and the
full shingle sets decide the rest.  In crowded bands, where not every pair is proposed, the
documents' rarest shingles find the similar pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.components import connected_components
from flowtable.llm.scratch import saved, small_batches
from flowtable.llm.words import NON_SPACE, hash_words, mix, shingle_sets, text_slices

BANDS, BAND_REGISTERS = 30, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
FILTER_BITS = 1 << 25
#: Shingles are counted in so many slots to tell rare from common ones.
RARITY_SLOTS = 1 << 18
#: How far below the threshold an estimate may lie before its pair is dropped unchecked:
#: five standard deviations of the estimate at a similarity of 0.8.
SLACK = 5 * (0.8 * 0.2 / REGISTERS) ** 0.5

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)


def compressed_registers(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit registers for each non-empty set."""
    begins = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(begins), REGISTERS), dtype=np.uint16)
    low = (sets >> np.uint64(32)).astype(np.uint32)
    for k in range(REGISTERS):
        values = (low ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint32(1))
        least = np.minimum.reduceat(values, begins).astype(np.uint64)
        zeros = 32 - np.frexp(least.astype(np.float64))[1]
        mantissa = (least << zeros.astype(np.uint64) << np.uint64(1) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - MANTISSA_BITS)
        out[:, k] = zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers of each row pair, less the share expected by accident.

    Two unrelated registers are equal when their leading zeros and their mantissas agree.
    """
    steps = 2.0 ** -np.arange(33)[:, None]
    zeros_a = np.exp(-size_a * steps / 2) - np.exp(-size_a * steps)
    zeros_b = np.exp(-size_b * steps / 2) - np.exp(-size_b * steps)
    accident = (zeros_a * zeros_b).sum(axis=0) / 2 ** MANTISSA_BITS
    return ((a == b).mean(axis=1) - accident) / (1 - accident)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                sets, starts = shingle_sets(*hash_words(data, offsets, NON_SPACE), words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                registers, keys = [None] * (last - first), [None] * (last - first)
                if len(full):
                    sums = [np.add.reduceat(x, starts[:-1][full]) for x in (sets, mix(sets ^ np.uint64(words)))]
                    for i, r, k in zip(full.tolist(), compressed_registers(sets, starts), np.stack(sums, axis=1)):
                        registers[i], keys[i] = r.tobytes(), k.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
                    ["id", "n_shingles", "set_key", "registers"])
    return run


def _likely(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            sizes = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            likely = estimated_jaccard(a, b, *sizes) >= percent / 100 - SLACK
            yield batch.select(["a", "b"]).filter(pa.array(likely))
    return run


def _set_bytes(words: int):
    """Each text's shingle set as sorted 48-bit values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                sets, starts = shingle_sets(*hash_words(data, offsets, NON_SPACE), words)
                short = (sets & np.uint64(0xFFFFFFFFFFFF)).view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.array([short[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())],
                    ["id", "shingles"])
    return run


def _unpacked(packed: bytes) -> np.ndarray:
    """The 48-bit values that :func:`_set_bytes` packed."""
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            last_key, last = None, None
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = x.as_py(), y.as_py()
                if x != last_key:
                    last_key, last = x, _unpacked(x)
                both = np.sort(np.concatenate((last, _unpacked(y))))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _needed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts that ``pairs`` name, and a few others, without shuffling any text.

    The ids set bits of a bitmap of ``FILTER_BITS`` bits, whatever their number, which is
    small enough to be sent to all tasks; joins on the ids drop what passes by accident.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    part, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmap = (pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id")))
              .groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("part", part).join(F.broadcast(bitmap), "part")
            .where(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0).select("id", "text"))


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    ends = [sets.select(F.col("id").alias(e), F.col("n_shingles").alias(f"n_{e}"),
                        F.col("registers").alias(f"registers_{e}")) for e in "ab"]
    sized = (pairs.join(ends[0], "a").join(ends[1], "b")
             .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))
    likely = saved(sized.mapInArrow(_likely(percent), pairs.select("a", "b").schema), "likely-pairs")
    full = saved(_needed(texts, likely).mapInArrow(
        _set_bytes(words), f"id {texts.schema['id'].dataType.simpleString()}, shingles binary"), "shingle-sets")
    both = (likely.join(full.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .join(full.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a"))
    return saved(both.mapInArrow(_linked(percent), likely.schema), "links")


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of the packed sets fall into each slot."""
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            counts += np.bincount(_unpacked(packed.as_py()) % np.uint64(RARITY_SLOTS), minlength=RARITY_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _size_step(sizes: np.ndarray) -> np.ndarray:
    """Sizes in steps of five per cent."""
    return np.floor(np.log(sizes) / np.log(1.05)).astype(np.int64)


def _rare_shingles(percent: int, rarity):
    """The shingles, from each set's rarest on, one of which any similar set must share.

    Two sets of ``n`` and ``m`` shingles are similar if they share ``percent * (n + m) /
    (100 + percent)``.  If the first one they share, in an order common to all sets, has
    ``place`` others before it, at most ``n - place`` are shared, which limits ``m`` to
    ``most``.  A set is listed once as the smaller of a pair, under the step of its own size,
    and as the larger under the steps of all sizes that the smaller may have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed in enumerate(batch.column("shingles")):
                values = _unpacked(packed.as_py())
                n = len(values)
                values = values[np.lexsort((values, rarity.value[values % np.uint64(RARITY_SLOTS)]))]
                most = (100 + percent) * (n - np.arange(n)) // percent - n
                least = -(-percent * n // 100)
                values, most = values[most >= least], most[most >= least]
                low, high = _size_step(np.array([least]))[0], _size_step(np.minimum(most, n))
                times = high - low + 1
                at = np.repeat(np.arange(len(values)), times)
                steps = low + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                small = np.flatnonzero(most >= n)
                at = np.concatenate((at, small))
                steps = np.concatenate((steps, np.full(len(small), _size_step(np.array([n]))[0])))
                rows = batch.select(["id", "component"]).take(pa.array(np.full(len(at), row)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.full(len(at), n)), pa.array(most[at]), pa.array(values[at].view(np.int64)),
                     pa.array(steps), pa.array(np.arange(len(at)) >= len(at) - len(small))],
                    ["id", "component", "n", "most", "shingle", "step", "smaller"])
    return run


def _rest_of_pairs(members: DataFrame, leaders: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that may be similar, of different groups, from all buckets in which
    documents of several groups are left that haven't been compared with each other.

    ``members`` has each bucket's documents with their groups.  The ``leaders`` have been
    compared with their whole buckets.
    """
    left = members.join(leaders, ["band", "id"], "left_anti")
    mixed = left.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = saved(left.join(mixed, "band", "left_semi").select("id", "component").distinct(), "undecided")
    id_type = texts.schema["id"].dataType.simpleString()
    sets = _needed(texts, left.select(F.col("id").alias("a"), F.col("id").alias("b"))).mapInArrow(
        _set_bytes(words), f"id {id_type}, shingles binary")
    sets = saved(sets.where("length(shingles) > 0").join(left, "id"), "undecided-sets")
    counts = np.zeros(RARITY_SLOTS, np.int64)
    slots, n = sets.select("shingles").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow().columns
    counts[slots.to_numpy()] = n.to_numpy()
    rare = saved(sets.mapInArrow(
        _rare_shingles(percent, texts.sparkSession.sparkContext.broadcast(counts)),
        f"id {id_type}, component {id_type}, n long, most long, shingle long, step long, smaller boolean"), "rare-shingles")
    x, y = rare.where("smaller").alias("x"), rare.where("NOT smaller").alias("y")
    return (x.join(y, ["shingle", "step"])
            .where("x.component <> y.component AND x.n <= y.n AND y.n <= x.most AND x.n <= y.most")
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, percent: int = 80, rounds: int = 2) -> DataFrame:
    """Group documents that a chain of near-duplicate links connects.

    Two documents are linked when their sets of lower-cased (A to Z) runs of ``words`` words
    share at least ``percent`` per cent of their union.  Returns, for each row of ``docs``,
    ``id``, ``n_shingles`` (its set's size), ``component_id`` (the smallest id of its group)
    and ``kept`` (true for that smallest id).

    Equal sets collapse into one before any comparison.  In every bucket of equal bands, all
    members are compared with one leader, the member that meets the most others anywhere, so
    work grows with the members and not with their pairs.  In the next of the ``rounds``, buckets
    that still hold several groups get a leader from outside the groups that have led.  Where
    members of several groups are still left, those that share one of their rarest shingles,
    as every similar pair does, are then compared with each other.

    A null or wordless text has an empty set and is linked with nothing.  Rows that share an
    id are judged by their own texts.  A row with a null id joins the group of its copies
    that have ids; with no such copy it is kept, with a null ``component_id``.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = saved(texts.mapInArrow(
        _sketches(words), f"id {id_type}, n_shingles long, set_key binary, registers binary"), "sketches")
    by_key = saved(sketches.where("n_shingles > 0").groupBy("set_key")
                   .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                        F.first("registers").alias("registers")), "distinct-sets")
    sets = by_key.where("id IS NOT NULL")

    width = 2 * BAND_REGISTERS
    bands = sets.select("id", F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width})))")
    ).alias("band"))
    shared = bands.groupBy("band").agg((F.count("*") - 1).alias("others")).where("others > 0")
    members = saved(bands.join(shared, "band"), "bucket-members")
    meets = members.groupBy("id").agg(F.sum("others").alias("meets"))
    members = saved(members.select("id", "band").join(meets, "id")
                    .withColumns({"component": F.col("id"), "led": F.lit(False)}), "ranked-members")

    tested = links = led_by = None
    for turn in range(rounds):
        leaders = saved(members.where("NOT led").groupBy("band").agg(
            F.max_by(F.struct("id", "component"), F.struct("meets", "id")).alias("leader")), "leaders")
        first = leaders.select("band", "leader.id")
        led_by = first if led_by is None else led_by.unionAll(first)
        pairs = (members.join(leaders, "band").where("component <> leader.component")
                 .select(F.least("leader.id", "id").alias("a"), F.greatest("leader.id", "id").alias("b")).distinct())
        pairs = saved(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        tested = pairs if tested is None else tested.unionAll(pairs)
        found = _verified(pairs, sets, texts, words, percent)
        links = found if links is None else links.unionAll(found)
        groups = saved(connected_components(links), "groups")
        named = groups.withColumnRenamed("node", "id")
        if turn == rounds - 1:
            break
        # Next round: leaders from outside the groups that have led, in an order of each bucket's own.
        led = leaders.select("band", "leader.id").join(named, "id", "left").select(
            "band", F.coalesce("component", "id").alias("leading"))
        members = saved(
            members.drop("component").join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
            .join(led, "band")
            .select("id", "band", F.xxhash64("band", "id").alias("meets"), "component",
                    (F.col("led") | (F.col("component") == F.col("leading"))).alias("led")), "open-members")

    grouped = members.select("id", "band").join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
    pairs = saved(_rest_of_pairs(grouped, led_by, texts, words, percent).join(tested, ["a", "b"], "left_anti"), "rest-of-pairs")
    found = _verified(pairs, sets, texts, words, percent)
    if not found.isEmpty():
        groups = saved(connected_components(links.unionAll(found)), "groups")

    named = by_key.select("set_key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    out = sketches.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component_id", "id")
    return out.select("id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates (see :func:`near_duplicate_groups`),
    that with the smallest id; all columns stay.  Of rows that repeat both id and text one is
    kept.  Rows without words are no duplicates of each other and all stay."""
    docs = docs.withColumn("_row", F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")))
    groups = saved(near_duplicate_groups(docs, "_row", text_column, **options), "duplicate-groups")
    gone = groups.where("NOT kept").select(F.col("id").alias("_row"))
    again = saved(groups.where("kept").groupBy("id").count().where("count > 1").select(F.col("id").alias("_row")), "repeated-rows")
    if again.isEmpty():
        return docs.join(gone, "_row", "left_anti").drop("_row")
    once = docs.join(again, "_row", "left_semi").dropDuplicates(["_row"])
    return docs.join(gone.unionAll(again), "_row", "left_anti").unionByName(once).drop("_row")
