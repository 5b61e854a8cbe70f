"""Near-duplicate documents by SimHash, found with a generalised pigeonhole search.

Fingerprints within ``distance`` bits of each other must agree on most bits of
at least one of a few partitions of the bits. Correlated bits share a
partition, and each partition's own threshold is chosen by dynamic programming
on the candidates it is expected to bring. Fingerprints meet in buckets of
equal partition bits and are compared there in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import connected_components, row_key, stored

BITS = 64
SHINGLE = 3
DISTANCE = 3
SEED = 42
#: A larger bucket is dealt out anew by more of its bits instead of being compared in one task.
BUCKET = 4096
#: What one comparison costs, in units of one bucket entry that is written and sorted.
PAIR_COST = 0.01


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; a text without words has 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)[:count].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones, step = np.zeros(BITS, np.int64), 1 << 14
    for k in range(0, count, step):
        part = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[k:k + step], ends[k:k + step], strict=True)], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, key, fp) for every row; ``fp`` is the SimHash as a signed 64-bit number. NULL texts count as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py() or "", shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("key"), "text")
    return rows.mapInArrow(run, "doc_id long, key long, fp long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, for all i and j (the diagonal counts single bits)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    out = np.zeros(BITS * BITS)
    for r in prints.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r.cell] = r.n
    return out.reshape(BITS, BITS)


def plan_partitions(counts: np.ndarray, n: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition; of all numbers of partitions, the plan with the least expected cost.

    With m partitions the thresholds add up to distance - m + 1, and -1 leaves
    a partition out: were every partition beyond its threshold, the texts
    would differ in more than ``distance`` bits.
    """
    p = counts.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    linked = np.abs((counts / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)).clip(0, 1)
    agree = np.maximum(p * p + (1 - p) * (1 - p), 0.5)

    def cost(bits: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        own = len(bits) / linked[np.ix_(bits, bits)].sum(1).mean() / len(bits)  # independent bits for each bit
        same = prod(agree[bits]) ** own / float(np.mean(agree[bits])) ** (t * own)
        return comb(len(bits), t) * (n + PAIR_COST * n * n / 2 * same)

    best = (float("inf"), [])
    for m in range(1, distance + 2):
        free, groups = set(range(BITS)), []
        for k in range(m):
            group = [max(free, key=lambda b: linked[b, list(free)].sum())]
            free.discard(group[0])
            while len(group) < (BITS * (k + 1)) // m - (BITS * k) // m:
                group.append(max(free, key=lambda b: linked[b, group].sum()))
                free.discard(group[-1])
            groups.append(sorted(group))
        # least[s]: least cost of the partitions so far whose thresholds, each raised by one, add up to s
        least = {0: (0.0, [])}
        for group in groups:
            nxt: dict[int, tuple[float, list[int]]] = {}
            for s, (c, ts) in least.items():
                for t in range(-1, distance - s + 1):
                    new = (c + cost(group, t), [*ts, t])
                    if s + t + 1 not in nxt or new[0] < nxt[s + t + 1][0]:
                        nxt[s + t + 1] = new
            least = nxt
        if distance + 1 in least and least[distance + 1][0] < best[0]:
            best = (least[distance + 1][0], list(zip(groups, least[distance + 1][1], strict=True)))
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def probe_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """The bits that must agree, for every way to leave out as many bits of a partition as its threshold says."""
    return [_signed(sum(1 << b for b in bits if b not in out)) for bits, t in plan for out in combinations(bits, t)]


def _narrower(mask: int, distance: int) -> list[int]:
    """Masks that add to ``mask`` one of distance + 1 parts of its free bits; two that differ in ``distance`` of them agree on a part."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [_signed((mask & (1 << BITS) - 1) | sum(1 << b for b in free[k::distance + 1])) for k in range(distance + 1)]


def _forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (indices) that connect whatever is connected by pairs within ``distance``."""
    links, rest = [], np.arange(len(prints))
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
        if near.any():
            found = rest[near].tolist()
            links += [(at, x) for x in found]
            queue += found
            rest = rest[~near]
    return links


def _bucket_links(distance: int, bucket: int):
    """For rows (mask, value, fp) sorted by bucket: links within each, or the rows of a bucket that is too large."""
    types = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("mask", pa.int64())])

    def out(a: np.ndarray, b: np.ndarray | None, mask: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b), pa.nulls(len(a), pa.int64()) if mask is None else pa.array(mask)], schema=types)

    def links(rows: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        prints = rows[2].view(np.uint64)
        a, b = [], []
        few = np.flatnonzero((size > 1) & (size <= 8))
        for shift in range(1, 8):  # small buckets: all pairs, one distance in the row order at a time
            for place in range(8 - shift):
                at = first[few[size[few] > place + shift]] + place
                near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance]
                a.append(near)
                b.append(near + shift)
        for k in np.flatnonzero((size > 8) & (size <= bucket)):
            if found := _forest(prints[first[k]: first[k] + size[k]], distance):
                x, y = np.array(found).T
                a.append(x + first[k])
                b.append(y + first[k])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
        return out(rows[2][a], rows[2][b], None)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, too_large = np.zeros((3, 0), np.int64), None
        for batch in batches:
            rows = np.concatenate([held, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)], axis=1)
            if too_large is not None:
                same = (rows[0] == too_large[0]) & (rows[1] == too_large[1])
                yield out(rows[2][same], None, rows[0][same])
                rows = rows[:, ~same]
                too_large = None if rows.shape[1] else too_large
            if not rows.shape[1]:
                held = rows
                continue
            first = np.flatnonzero(np.append(True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])))
            size = np.diff(np.append(first, rows.shape[1]))
            for k in np.flatnonzero(size[:-1] > bucket):
                yield out(rows[2][first[k]: first[k + 1]], None, rows[0][first[k]: first[k + 1]])
            yield links(rows, first[:-1], size[:-1])
            held = rows[:, first[-1]:]
            if size[-1] > bucket:
                too_large = (held[0, 0], held[1, 0])
                yield out(held[2], None, held[0])
                held = held[:, :0]
        if held.shape[1]:
            yield links(held, np.array([0]), np.array([held.shape[1]]))

    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all pairs within ``distance`` bits.

    A bucket that holds more than ``bucket`` fingerprints is split by further
    bits, again and again; as they are distinct, those that agree on all but a
    few bits are few. Nothing is dropped, and no bucket gives more links than
    it has members.
    """
    spark = prints.sparkSession
    masks = probe_masks(plan_partitions(bit_counts(prints), prints.count(), distance))
    entries = prints.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    found = None
    while True:
        keyed = entries.select("mask", F.col("mask").bitwiseAND(F.col("fp")).alias("value"), "fp").repartition("mask", "value").sortWithinPartitions("mask", "value", "fp")
        step = stored(keyed.mapInArrow(_bucket_links(distance, bucket), "a long, b long, mask long"), "simhash-links")
        links = step.where("mask is null").select("a", "b")
        found = links if found is None else found.union(links)
        wide = [r.mask for r in step.where("mask is not null").select("mask").distinct().collect()]  # one for each probe mask
        if not wide:
            return found
        narrower = spark.createDataFrame([(m, _narrower(m, distance)) for m in wide], "mask long, masks array<long>")
        entries = step.where("mask is not null").join(narrower, "mask").select(F.col("a").alias("fp"), F.explode("masks").alias("mask")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """(doc_id, key, fingerprint, component_id, component) for every document.

    Texts whose SimHashes differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest doc_id that links reach. Texts without
    words (NULL, empty) share fingerprint 0 and are linked like any others.
    Rows that share an id keep a row each, so that two components may have the
    same component_id; ``component`` tells them apart. A component without any
    id has a NULL component_id.
    """
    rows = stored(fingerprints(docs, shingle), "simhash")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash-distinct")
    parts = stored(connected_components(near_links(prints.select("fp"), distance, bucket)), "components")
    named = prints.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = named.select("fp", "component").join(least, "component").select("fp", "component", "component_id")
    return rows.join(ids, "fp").select("doc_id", "key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents, of each near-duplicate group only the one with the smallest id; columns stay as they are."""
    found = near_duplicates(docs, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key"))
    kept = found.groupBy("component").agg(first.alias("k")).select(F.col("k.doc_id").alias("_id"), F.col("k.key").alias("_key"))
    # the input's columns travel in a struct, so that they can have any name
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own"), row_key("doc_id", "text").alias("own_key"))
    same = F.col("own").eqNullSafe(F.col("_id")) & (F.col("own_key") == F.col("_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own", "own_key"]).select("row.*")
