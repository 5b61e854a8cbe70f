"""Group documents whose sets of word shingles are nearly equal, with a size-aware join.

Two sets link when their intersection is at least PERCENT of their union. Small
sets list all their subsets of the size that a link needs to share, so that
linked ones meet at an equal subset. Large sets look through the inverted
lists of their rarest shingles, one of which a linked set must share. A cost
estimate over the histogram of sizes says where small ends. Sets that meet are
compared by parity bitmaps, which rule out most of the others, then in full.
Sets too large for the bitmaps to tell apart are dealt into more parts than
linked ones differ in shingles, and meet where a whole part is equal: the more
sets there are, the more of them share some rare shingle, but not a part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import connected_components, join_counted, row_key, stored

SHINGLE, PERCENT = 3, 90
#: Cells of the table that estimates how common a shingle is, and bits of a parity bitmap.
CELLS, BITS = 1 << 20, 512
#: Larger sets meet by parts: unrelated ones differ in half the bits of a bitmap, linked ones of this size in a third at most.
LARGE = 3 * BITS
#: Sets that are compared in one group; a longer inverted list is cut into slices.
SLICE = 4096
#: What one place in an inverted list costs to look through, in units of one listed subset.
SCAN_COST = 4
#: Bits of the table that picks out the texts to compare.
MARKS = 1 << 27
#: Larger sets are never worth listing subsets of.
MOST_SMALL = 40

_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def shingles(text: str, words: dict[bytes, int]) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    own = text.encode("utf-8", "replace").lower().split()
    if not own:
        return np.zeros(0, np.uint64)
    h = np.zeros(max(len(own), SHINGLE), np.uint64)
    h[: len(own)] = np.fromiter(map(words.__getitem__, own), np.uint64, len(own))
    out = np.zeros(len(h) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        out = (out ^ h[k: k + len(out)]) * _ODD
        out ^= out >> np.uint64(32)
    return np.unique(out)


def shared(a: int, b: int) -> int:
    """How many shingles sets of sizes a and b must share to link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _partners(n: int) -> range:
    """The sizes of sets that one of size n can link to."""
    return range(-(-PERCENT * n // 100), 100 * n // PERCENT + 1)


def _subset_sizes(n: int) -> set[int]:
    return {shared(n, b) for b in _partners(n)}


def _range_end(n: int) -> int:
    """The largest size in the range that n, more than LARGE, is in; each range ends at one and a half times the last end."""
    end = LARGE * 3 // 2
    while end < n:
        end = end * 3 // 2
    return end


def set_parts(own: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's places for links to sets of up to ``end`` shingles: a hash of each part, and where the parts begin and end.

    There is one part more than linked sets differ in shingles, so at least
    one part of theirs is equal. Parts are equal ranges of the hashes.
    """
    count = (100 - PERCENT) * 2 * end // (100 + PERCENT) + 1
    borders = np.arange(1, count, dtype=np.uint64) * np.uint64((1 << 64) // count)
    at = np.concatenate([[0], np.searchsorted(own, borders), [len(own)]])
    sums = np.append(np.uint64(0), np.cumsum(own, dtype=np.uint64))[at]
    return sums[1:] - sums[:-1] + (np.arange(count, dtype=np.uint64) + np.uint64(end << 32)) * _ODD, at


def largest_small(sizes: dict[int, int]) -> int:
    """The size up to which listing subsets costs least, by the number of sets of each size."""
    def cost(limit: int) -> int:
        subsets = sum(k * sum(comb(n, c) for c in _subset_sizes(n) if c <= n) for n, k in sizes.items() if n <= limit)
        scans = sum(k * (n - shared(n, _partners(n)[0]) + 1) for n, k in sizes.items() if _partners(n)[-1] > limit)
        return subsets + SCAN_COST * scans

    return min(range(MOST_SMALL + 1), key=cost)


def _set_id(own: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63)


def _parity(own: np.ndarray, bits: int) -> bytes:
    """A bitmap that tells for each remainder by ``bits`` whether an odd number of shingles has it."""
    return np.packbits(np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _wide_parity(own: np.ndarray) -> bytes | None:
    """For sets that a bitmap of BITS is short for, one that grows with the set, to at most a bit for each shingle."""
    return _parity(own, 1 << (len(own) // 2).bit_length()) if len(own) >= 2 * BITS else None


def _describe(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n, set, parity, wide) for every row, and a row for each task with ``cells``, its counts of shingles."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cells = _WordHashes(), np.zeros(CELLS, np.uint32)
        names = ["doc_id", "key", "n", "set", "parity", "wide", "cells"]
        for batch in batches:
            n, sets, parity, wide = [], [], [], []
            for text in batch.column(2):
                own = shingles(text.as_py() or "", words)
                n.append(len(own))
                sets.append(_set_id(own) if len(own) else None)
                parity.append(_parity(own, BITS))
                wide.append(_wide_parity(own))
                np.add.at(cells, (own >> np.uint64(44)).astype(np.int64), np.uint32(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(sets, pa.int64()), pa.array(parity, pa.binary()), pa.array(wide, pa.binary()), pa.nulls(len(n), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(4)), *(pa.nulls(1, pa.binary()) for _ in range(2)), pa.array([cells.tobytes()], pa.binary())], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("key"), "text")
    return rows.mapInArrow(run, "doc_id long, key long, n long, set long, parity binary, wide binary, cells binary")


def _commonness(cells: DataFrame, slice_sets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How common the shingles of each cell are, in one byte; the cells whose lists are cut, and into how many slices.

    The counts are added up in a few tasks, then in one, so that little more than a megabyte comes back.
    """
    def total(batches: Iterable[pa.RecordBatch], kind: type) -> np.ndarray:
        out = np.zeros(CELLS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                out += np.frombuffer(row.as_buffer(), kind)
        return out

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([total(batches, np.uint32).tobytes()], pa.binary())], ["cells"])

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = total(batches, np.int64)
        slices = 1 + np.maximum(0, common - 2 * np.median(common)).astype(np.int64) // slice_sets
        cut = np.flatnonzero(slices > 1)
        found = (np.round(4 * np.log2(common + 1.0)).astype(np.uint8), cut.astype(np.int32), slices[cut].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in found], ["level", "cut", "slices"])

    some = stored(cells.coalesce(32).mapInArrow(add, "cells binary"), "shingle-cells")
    found = some.coalesce(1).mapInArrow(rate, "level binary, cut binary, slices binary").first()
    return np.frombuffer(found.level, np.uint8), np.frombuffer(found.cut, np.int32), np.frombuffer(found.slices, np.int32)


def _meetings(docs: DataFrame, small: int, common: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """(place, slice, slices, set, n): where sets can meet those that they link to.

    A place is a subset, for sets up to ``small``, a shingle, or a part, for
    those over LARGE. A shingle whose cell is far fuller than most has its
    list cut into slices, and so has a part of such shingles alone.
    """
    level, cut, slices = common

    def slices_of(cell: np.ndarray) -> np.ndarray:
        at = np.searchsorted(cut, cell).clip(0, max(len(cut) - 1, 0))
        return np.where(cut[at] == cell, slices[at], 1) if len(cut) else np.ones(len(cell), np.int64)

    def subsets(own: np.ndarray) -> list[int]:
        values, n = own.tolist(), len(own)
        total, top = sum(values), 1 << 64
        return [hash((c, (total - sum(out)) % top)) for c in _subset_sizes(n) if c <= n for out in combinations(values, n - c)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = _WordHashes(), set()
        for batch in batches:
            places, parts, counts, sets, sizes = [], [], [], [], []

            def meet(at: np.ndarray, cut: np.ndarray, own: int, n: int) -> None:
                places.append(at)
                counts.append(cut)
                parts.append((at.view(np.uint64) ^ np.uint64(own + (1 << 63))) * _ODD % cut.astype(np.uint64))
                sets.append(np.full(len(at), own, np.int64))
                sizes.append(np.full(len(at), n, np.int64))

            for text in batch.column(0):
                own = shingles(text.as_py(), words)
                if not len(own) or (ident := _set_id(own)) in seen:
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(ident)
                if len(own) <= small:
                    at = np.array(subsets(own), np.int64)
                    meet(at, np.ones(len(at), np.int64), ident, len(own))
                most = _partners(len(own))[-1]
                cell = (own >> np.uint64(44)).astype(np.int64)
                for end in {_range_end(n) for n in (len(own), most) if n > LARGE}:
                    at, borders = set_parts(own, end)
                    # an empty part has no shingle to go by, and its list is short
                    least = np.minimum.reduceat(np.append(slices_of(cell), 1), borders[:-1])
                    meet(at.view(np.int64), np.where(np.diff(borders) > 0, least, 1), ident, len(own))
                if small < most and len(own) <= LARGE:
                    rare = np.lexsort((own, level[cell]))[: len(own) - shared(len(own), _partners(len(own))[0]) + 1]
                    meet(own[rare].view(np.int64), slices_of(cell[rare]), ident, len(own))
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (places, parts, counts, sets, sizes)], ["place", "slice", "slices", "set", "n"])

    return docs.select("text").where("text is not null").mapInArrow(run, "place long, slice long, slices long, set long, n long")


def _groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Sorted rows, as columns, in pieces that hold whole groups of equal first ``keys`` columns."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        new = [np.array(c.to_pylist(), object) if pa.types.is_binary(c.type) else c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
        same = np.all([c == c[-1] for c in held[:keys]], axis=0) if len(held[0]) else np.zeros(0, bool)
        end = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
        if end:
            yield [c[:end] for c in held]
            held = [c[end:] for c in held]
    if held is not None and len(held[0]):
        yield held


def _with_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by place, slice, n and set, those whose list has another set of a size near enough; each set once."""
    for place, part, slices, sets, n in _groups(batches, 2):
        new = np.append(True, (place[1:] != place[:-1]) | (part[1:] != part[:-1]) | (sets[1:] != sets[:-1]))
        place, part, slices, sets, n = (c[new] for c in (place, part, slices, sets, n))
        near = (place[1:] == place[:-1]) & (part[1:] == part[:-1]) & (100 * n[:-1] >= PERCENT * n[1:])
        keep = np.append(near, False) | np.append(False, near) | (slices > 1)
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (place, part, slices, sets, n)], ["place", "slice", "slices", "set", "n"])


def _may_link(a_n: np.ndarray, a: np.ndarray, b_n: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sizes and parity bitmaps leave a link possible; the bitmaps differ in no more bits than the sets in shingles."""
    total = a_n + b_n
    most = total - 2 * -(-PERCENT * total // (100 + PERCENT))
    apart = np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)
    return (apart <= most) & (100 * np.minimum(a_n, b_n) >= PERCENT * np.maximum(a_n, b_n))


def _bits(parity: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(parity), np.uint64).reshape(-1, BITS // 64)


def _first_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, place) of sets that may link: all of a short list, for a longer one as many as join up what may be linked.

    ``place`` is NULL where all pairs of the list are there.
    """
    for place, part, n, sets, parity in _groups(batches, 2):
        bits = _bits(parity)
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (part[1:] != part[:-1])))
        size = np.diff(np.append(first, len(place)))
        a, b, at = [], [], []
        few = size <= 8
        for shift in range(1, 8):
            for k in range(8 - shift):
                x = first[few & (size > k + shift)] + k
                x = x[_may_link(n[x], bits[x], n[x + shift], bits[x + shift])]
                a.append(sets[x])
                b.append(sets[x + shift])
        short = sum(map(len, a))
        for begin, count in zip(first[~few].tolist(), size[~few].tolist(), strict=True):
            rest, queue = np.arange(begin, begin + count), []
            while len(rest):
                if not queue:
                    queue, rest = [rest[0]], rest[1:]
                one = queue.pop(0)
                near = _may_link(n[one], bits[one], n[rest], bits[rest])
                found, rest = rest[near], rest[~near]
                queue += found.tolist()
                a.append(np.full(len(found), sets[one]))
                b.append(sets[found])
                at.append(np.full(len(found), place[one]))
        a, b = np.concatenate(a), np.concatenate(b)
        at = np.concatenate([np.zeros(short, np.int64), *at])
        a, b, at = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b), at]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(at, mask=at == 0)], ["a", "b", "place"])


def _rest_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that may link across components: each list's sets against those that come to look through it."""
    now, held = None, []
    for batch in batches:
        place, part, visits, n, sets, component = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(6))
        if not len(place):
            continue
        bits = _bits(np.array(batch.column(6).to_pylist(), object))
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (part[1:] != part[:-1]) | (visits[1:] != visits[:-1])))
        for begin, end in zip(first, np.append(first[1:], len(place)), strict=True):
            own = (n[begin:end], sets[begin:end], component[begin:end], bits[begin:end])
            if (place[begin], part[begin]) != now:
                now, held = (place[begin], part[begin]), []
            if not visits[begin]:
                held = [np.concatenate(x) for x in zip(held, own, strict=True)] if held else list(own)
                continue
            pairs = [np.zeros((2, 0), np.int64)]
            for k in range(end - begin if held else 0):
                near = (held[2] != own[2][k]) & _may_link(own[0][k], own[3][k], held[0], held[3])
                pairs.append(np.stack([np.minimum(held[1][near], own[1][k]), np.maximum(held[1][near], own[1][k])]))
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _marks(keys: DataFrame) -> np.ndarray:
    """A table of bits with one set for each key, by the lower bits of the key; at most MARKS bits, which then let more pass."""
    bits = min(MARKS, 1 << (8 * keys.count()).bit_length() + 3)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(bits, bool)
        for batch in batches:
            out[batch.column(0).to_numpy() & (bits - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(out).tobytes()], pa.binary())], ["marks"])

    return np.frombuffer(keys.select("key").coalesce(1).mapInArrow(mark, "marks binary").first().marks, np.uint8)


def _wide_may_link(a_n: int, a: bytes, b_n: int, b: bytes) -> bool:
    """As ``_may_link``, by bitmaps whose sizes are powers of two: the longer one is folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) <= a_n + b_n - 2 * shared(a_n, b_n)


def _close(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that may link by their wide bitmaps too, so that few sets are sent in full for nothing."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = zip(*(batch.column(k).to_pylist() for k in range(2, 6)), strict=True)
            keep = [a is None or b is None or _wide_may_link(a_n, a, b_n, b) for a_n, a, b_n, b in ends]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (distinct.select(F.col("set").alias(x), F.col("n").alias(f"{x}_n"), F.col("wide").alias(f"{x}_wide")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "a_n", "a_wide", "b_n", "b_wide")
    return both.mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets link, compared in full."""
    pairs = stored(_close(pairs, distinct), "shingle-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    marks = _marks(stored(rows.join(ends, "set").groupBy("set").agg(F.min("key").alias("key")), "shingle-texts"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            at = batch.column(0).to_numpy() & (8 * len(marks) - 1)
            texts = batch.column(1).filter(pa.array(marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1))
            found = [x for t in texts if len(x := shingles(t.as_py(), words))]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["set", "members"])

    own = docs.where("text is not null").select(row_key("doc_id", "text").alias("key"), "text")
    sets = own.mapInArrow(read, "set long, members binary").join(ends, "set", "left_semi")
    sets = stored(sets.groupBy("set").agg(F.first("members").alias("members")), "shingle-sets")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= shared(len(x), len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    uses = stored(pairs.groupBy("a").agg(F.count("*").alias("uses")), "pair-counts")
    left = stored(uses.join(sets, uses.a == sets.set).select("a", "uses", F.col("members").alias("a_members")), "pair-sets")
    both = join_counted(pairs, left, "a", "uses").join(sets.select(F.col("set").alias("b"), "members"), "b")
    return both.select("a", "b", "a_members", "members").mapInArrow(compare, "a long, b long")


def shingle_groups(docs: DataFrame, slice_sets: int = SLICE) -> DataFrame:
    """(doc_id, key, n_shingles, component_id, component) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links between sets reach, the
    row's own included. Rows with equal sets are linked; those without words
    (NULL, empty) have an empty set and are linked with nothing. Rows that
    share an id keep a row each; ``component`` tells their groups apart. Sets
    are told apart by 64-bit hashes.
    """
    described = stored(_describe(docs), "shingle-counts")
    rows = described.where("cells is null").select("doc_id", "key", "n", "set")
    common = _commonness(described.where("cells is not null").select("cells"), slice_sets)
    sizes = {r.n: r["count"] for r in rows.where(F.col("n").between(1, 2 * MOST_SMALL)).groupBy("n").count().collect()}
    distinct = stored(described.where("set is not null").groupBy("set").agg(F.first("n").alias("n"), F.first("parity").alias("parity"), F.first("wide").alias("wide")), "shingle-distinct")

    met = _meetings(docs, largest_small(sizes), common).repartition("place", "slice").sortWithinPartitions("place", "slice", "n", "set")
    met = stored(met.select("place", "slice", "slices", "set", "n").mapInArrow(_with_partners, "place long, slice long, slices long, set long, n long"), "shingle-meetings")
    lists = met.join(distinct.select("set", "parity"), "set").repartition("place", "slice").sortWithinPartitions("place", "slice", "n", "set")
    first = stored(lists.select("place", "slice", "n", "set", "parity").mapInArrow(_first_pairs, "a long, b long, place long"), "shingle-pairs")
    pairs = stored(first.select("a", "b").distinct(), "shingle-pairs")
    links = stored(_linked(pairs, distinct, docs, rows), "shingle-links")
    parts = stored(connected_components(links), "components")

    # where a link was possible but is none, or a list was cut, sets of different components have yet to be compared
    open_ = first.where("place is not null").join(links, ["a", "b"], "left_anti").select("place").union(met.where("slices > 1").select("place")).distinct()
    often = stored(met.groupBy("place").agg(F.count("*").alias("uses")).join(open_, "place", "left_semi"), "shingle-lists")
    left = join_counted(met, often, "place", "uses").join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    left = stored(left, "shingle-rest")
    if not left.isEmpty():
        held = left.groupBy("place", "component").agg(F.count("*").alias("n")).groupBy("place").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"))
        held = stored(held.where("parts > 1").select("place", F.col("most.component").alias("largest")).join(often, "place"), "shingle-lists")
        left = join_counted(left, held, "place", "uses").join(distinct.select("set", "parity"), "set")
        # the sets of a list's largest component wait in their slice; all others wait too, and visit every slice
        visit = left.where("component <> largest").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        every = left.withColumn("visits", F.lit(False)).unionByName(visit.withColumn("visits", F.lit(True)))
        every = every.repartition("place", "slice").sortWithinPartitions("place", "slice", "visits")
        more = every.select("place", "slice", "visits", "n", "set", "component", "parity").mapInArrow(_rest_pairs, "a long, b long")
        more = stored(more.distinct().join(pairs, ["a", "b"], "left_anti"), "shingle-pairs")
        if not more.isEmpty():
            links = stored(links.union(_linked(more, distinct, docs, rows)), "shingle-links")
            parts = stored(connected_components(links), "components")

    named = rows.join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    named = stored(named, "shingle-groups")
    least = stored(named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members")), "group-names")
    grouped = join_counted(named.where("component is not null"), least, "component", "members")
    alone = named.where("component is null").withColumn("component_id", F.col("doc_id"))
    return grouped.unionByName(alone.select(*grouped.columns)).select("doc_id", "key", F.col("n").alias("n_shingles"), "component_id", "component")
