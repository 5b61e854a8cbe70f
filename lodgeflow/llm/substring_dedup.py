"""Remove byte strings that an earlier document holds too, with a sparse distributed suffix array.

Of all suffixes only those at anchors are sorted: the least hash of 16 bytes
within every 50 bytes, so equal strings of 50 bytes share an anchor at the
same place. Anchors that only one document has are left out first. The
suffixes at the others, with the bytes before them, are range partitioned by
their leading bytes at sampled splitters; each bucket sorts them, compares
neighbours, and so finds which strings around an anchor an earlier document
has as well. Surroundings that a task meets in several documents leave it once,
so a passage that very many documents hold stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import row_key

#: Bytes that make a match, bytes of an anchor, and bytes kept on either side of it.
LENGTH, GRAM = 50, 16
SIDE = LENGTH - GRAM
#: Bytes of text for each bucket, and that a task scans at a time.
BUCKET_BYTES, SCAN = 12 << 20, 1 << 18
#: Bytes of text that a task holds anchors of before it passes them on.
PIECE = 8 << 20
NO_ID = 2**63 - 1

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _scans(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """(index, begin in the text, bytes) of texts by about SCAN bytes; a longer text comes in overlapping parts."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), SCAN):
            part = text[at: at + SCAN + LENGTH - 1]
            if len(part) >= LENGTH:
                parts.append((i, at, part))
                size += len(part)
            if size >= SCAN:
                yield parts
                parts, size = [], 0
    if parts:
        yield parts


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, hash) of all anchors: of each window of LENGTH bytes, the first of its GRAM-byte strings with the least hash."""
    found = []
    for parts in _scans(texts):
        sizes = np.array([len(p) for _, _, p in parts])
        begins = np.cumsum(sizes) - sizes
        h = (np.frombuffer(b"".join(p for _, _, p in parts), np.uint8).astype(np.uint64) + np.uint64(1)) * _A
        for step in (1, 2, 4, 8):  # from hashes of `step` bytes to hashes of twice as many
            h = h[:-step] * _B + h[step:]
            h ^= h >> np.uint64(31)
        h *= _A
        least = (h & ~np.uint64(0xFFFFFF)) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while width <= SIDE:
            step = min(width, SIDE + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = np.ones(len(least), bool)
        for b in begins[1:]:
            inside[b - LENGTH + 1: b] = False
        at = (least[inside] & np.uint64(0xFFFFFF)).astype(np.int64)
        at = at[np.append(True, at[1:] != at[:-1])]
        own = np.searchsorted(begins, at, side="right") - 1
        index, start = np.array([(i, s) for i, s, _ in parts]).T
        least_hash = h[at]
        # the least hashes begin with low bits; with the halves swapped they spread evenly over buckets
        found.append((index[own], at - begins[own] + start[own], (least_hash << np.uint64(32) | least_hash >> np.uint64(32)) & ~np.uint64(0xFFFF)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about PIECE bytes of text and less than 65536 rows."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // PIECE + np.arange(len(sizes)) // 65_535 * (1 << 32)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)] if len(sizes) else []
        for begin, end in pairwise(cuts):
            yield batch.slice(begin, end - begin)


def _bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _packed(grams: np.ndarray) -> bytes:
    """The upper 6 bytes of each hash; the lower ones are zero."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    grams = np.zeros((len(data) // 6, 8), np.uint8)
    grams[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return grams.view("<u8").ravel()


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed with all their first bytes together, then all second ones: small numbers take few bytes."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ``keys``, which are sorted, and the ``values`` of each."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.split(values, first[1:]) if len(first) else []


def _run_lengths(ids: np.ndarray) -> bytes:
    """Sorted ids as pairs of an id and how often it occurs."""
    return np.stack(np.unique(ids, return_counts=True), axis=1).astype(np.int64).tobytes()


def _shared_anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """(id, grams): for each document the hashes of its anchors that another document has too."""
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids = batch.column("id").to_numpy()
            own, _, gram = anchors(_bytes(batch))
            order = np.lexsort((own, gram))
            own, gram = own[order].astype(np.uint16), gram[order]
            new = np.append(True, (gram[1:] != gram[:-1]) | (own[1:] != own[:-1]))[: len(gram)]
            own, gram = own[new], gram[new]
            bucket = ((gram >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            held, first = np.unique(bucket, return_index=True)
            for b, begin, end in zip(held, first, np.append(first[1:], len(bucket)), strict=True):
                used, own_b = np.unique(own[begin:end], return_inverse=True)
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([b], pa.int32()), "ids": [ids[used].tobytes()], "own": [own_b.astype(np.uint16).tobytes()], "grams": [_packed(gram[begin:end])]})

    def shared(table: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x, np.int64)[np.frombuffer(o, np.uint16)] for x, o in zip(table.column("ids").to_pylist(), table.column("own").to_pylist(), strict=True)]
        ids, grams = np.concatenate(ids), _unpacked(b"".join(table.column("grams").to_pylist()))
        order = np.argsort(grams, kind="stable")
        ids, grams = ids[order], grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        several = np.repeat(np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first), np.diff(np.append(first, len(ids))))
        ids, grams = ids[several], grams[several]
        part = ids % buckets
        order = np.lexsort((ids, part))
        held, groups = _groups(part[order], order)
        return pa.table({"part": pa.array(held, pa.int64()), "ids": pa.array([_run_lengths(ids[k]) for k in groups], pa.binary()), "grams": pa.array([_packed(grams[k]) for k in groups], pa.binary())})

    def by_document(table: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64).reshape(-1, 2)
        ids, grams = np.repeat(runs[:, 0], runs[:, 1]), _unpacked(b"".join(table.column("grams").to_pylist()))
        order = np.argsort(ids, kind="stable")
        held, groups = _groups(ids[order], order)
        return pa.table({"id": pa.array(held, pa.int64()), "grams": pa.array([_packed(grams[k]) for k in groups], pa.binary())})

    packed = rows.select("id", "text").mapInArrow(spread, "bucket int, ids binary, own binary, grams binary")
    return packed.groupBy("bucket").applyInArrow(shared, "part long, ids binary, grams binary").groupBy("part").applyInArrow(by_document, "id long, grams binary")


def _around(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SIDE bytes before each place and LENGTH from it on, zeros beyond the text; how many bytes are real on either side of the anchor."""
    padded = np.frombuffer(bytes(SIDE) + text + bytes(SIDE), np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(padded, SIDE + LENGTH)[places]
    return rows, np.minimum(places, SIDE).astype(np.uint8), np.minimum(len(text) - places - GRAM, SIDE).astype(np.uint8)


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """The order of equally long byte strings: by their first 8 bytes, then only those that tie by the next 8, and so on."""
    width = -(-rows.shape[1] // 8) * 8
    words = np.zeros((len(rows), width), np.uint8)
    words[:, : rows.shape[1]] = rows
    words = words.view(">u8")
    order = np.argsort(words[:, 0], kind="stable")
    group = np.cumsum(np.append(0, np.diff(words[order, 0].astype(np.uint64)) != 0)) if len(rows) else order
    for k in range(1, words.shape[1]):
        size = np.bincount(group) if len(group) else group
        tied = np.flatnonzero(size[group] > 1) if len(group) else group
        if not len(tied):
            break
        part, key = order[tied], words[order[tied], k].astype(np.uint64)
        within = np.lexsort((key, group[tied]))
        order[tied] = part[within]
        key, old = key[within], group[tied]
        split = np.zeros(len(group), bool)
        split[1:] = group[1:] != group[:-1]
        split[tied[1:]] |= (key[1:] != key[:-1]) | (old[1:] != old[:-1])
        group = np.cumsum(split)
    return order


def _classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of byte strings, and for each but the first how many leading bytes it shares with its neighbour."""
    order = multikey_order(rows)
    differ = rows[order[1:]] != rows[order[:-1]]
    return order, np.where(differ.any(1), differ.argmax(1), rows.shape[1])


def covered(rows: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor's surroundings, the first and last start (0 to SIDE) of a LENGTH-byte string that a smaller id has too; -1 for none."""
    n = len(rows)
    low, high = np.full(n, 255, np.int16), np.full(n, -1, np.int16)
    ahead, ahead_same = _classes(rows[:, SIDE:])  # suffixes from the anchor on
    behind, behind_same = _classes(np.hstack([rows[:, SIDE: SIDE + GRAM], rows[:, SIDE - 1:: -1]]))  # the anchor, then backwards from it
    for start in range(SIDE + 1):
        before, after = SIDE - start, start
        use = np.flatnonzero((left >= before) & (right >= after))
        if len(use) < 2:
            continue
        a, b = np.zeros(n, np.int64), np.zeros(n, np.int64)
        a[ahead[1:]] = np.cumsum(ahead_same < GRAM + after)
        b[behind[1:]] = np.cumsum(behind_same < GRAM + before)
        key = a[use] * n + b[use]
        order = np.argsort(key, kind="stable")
        key, own = key[order], ids[use][order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(key))))
        hit = use[order[least < own]]
        low[hit] = np.minimum(low[hit], start)
        high[hit] = start
    return low, high


def _repeated_here(around: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether equal surroundings with a smaller id are among these. The others alone need comparing with those of other tasks."""
    words = np.zeros((len(around), -(-(SIDE + LENGTH + 2) // 8) * 8), np.uint8)
    words[:, : SIDE + LENGTH], words[:, -2], words[:, -1] = around, left, right
    words = words.view(np.uint64)
    h = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        h = (h ^ words[:, k]) * _A
        h ^= h >> np.uint64(31)
    order = np.lexsort((ids, h))
    new = np.append(True, (words[order[1:]] != words[order[:-1]]).any(1))
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.zeros(len(ids), bool)
    repeated[order] = ids[order] > least
    return repeated


def _by_part(ids: np.ndarray, keys: np.ndarray, spans: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(part, ids, keys, spans) with the spans of each document joined; a document's part follows from its key."""
    if not len(ids):
        return
    order = np.lexsort((keys, ids))
    ids, keys, spans = ids[order], keys[order], spans[order]
    document = np.cumsum(np.append(False, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])))
    first = np.flatnonzero(np.append(True, document[1:] != document[:-1]))
    joined = _union(spans + (document << 40)[:, None])  # documents lie too far apart to touch
    document = joined[:, 0] >> 40
    spans = joined - (document << 40)[:, None]
    ids, keys = ids[first][document], keys[first][document]
    part = keys % parts
    order = np.argsort(part, kind="stable")
    for p, k in zip(*_groups(part[order], order), strict=True):
        yield int(p), ids[k].tobytes(), keys[k].tobytes(), spans[k].tobytes()


def _repeats(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """(id, spans): for each document pairs (key, begin and end of removed strings). ``rows`` have the shared anchors in ``grams``."""
    buckets = len(splitters) + 1

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = _bytes(batch)
            own, place, gram = anchors(texts)
            wanted = [_unpacked(g) for g in batch.column("grams").to_pylist()]
            ends = np.searchsorted(own, np.arange(len(texts) + 1))
            parts = []
            for i, text in enumerate(texts):
                at = place[ends[i]: ends[i + 1]][np.isin(gram[ends[i]: ends[i + 1]], wanted[i])]
                if len(at):
                    parts.append((np.full(len(at), i), at, *_around(text, at)))
            if not parts:
                continue
            own, at, around, left, right = (np.concatenate(x) for x in zip(*parts, strict=True))
            lead = np.ascontiguousarray(around[:, SIDE: SIDE + GRAM]).view(f"S{GRAM}").ravel()
            bucket = np.searchsorted(splitters, lead, side="right")
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            known = _repeated_here(around, left, right, ids[own])
            spans = np.stack([at - left, at + GRAM + right], axis=1)[known]
            for part, *packed in _by_part(ids[own[known]], keys[own[known]], spans, buckets):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([-1 - part], pa.int32()), **{c: [x] for c, x in zip(("ids", "keys", "places"), packed, strict=True)},
                                                  "sides": pa.array([None], pa.binary()), "around": pa.array([None], pa.binary())})
            own, at, around, left, right, bucket = (x[~known] for x in (own, at, around, left, right, bucket))
            # in sorted order, equal surroundings are neighbours, which compresses them well
            order = np.lexsort((np.ascontiguousarray(around[:, SIDE: SIDE + 8]).view(">u8").ravel(), bucket))
            held, first = np.unique(bucket[order], return_index=True)
            for b, k in zip(held, np.split(order, first[1:]), strict=True):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([b], pa.int32()), "ids": [_planes(ids[own[k]])], "keys": [keys[own[k]].tobytes()], "places": [_planes(at[k])],
                                                  "sides": [left[k].tobytes() + right[k].tobytes()], "around": [pa.compress(around[k].tobytes(), "zstd", asbytes=True)]})

    def compare(table: pa.Table) -> pa.Table:
        whole = lambda c: np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64)
        keys = whole("keys")
        if table.column("bucket")[0].as_py() < 0:  # found before, within one task
            ids, spans = whole("ids"), whole("places").reshape(-1, 2)
        else:
            sides = [np.frombuffer(x, np.uint8).reshape(2, -1) for x in table.column("sides").to_pylist()]
            ids, places = (np.concatenate([_from_planes(x, s.shape[1]) for x, s in zip(table.column(c).to_pylist(), sides, strict=True)]) for c in ("ids", "places"))
            left, right = np.concatenate(sides, axis=1)
            packed = zip(table.column("around").to_pylist(), sides, strict=True)
            around = np.concatenate([np.frombuffer(pa.decompress(x, s.shape[1] * (SIDE + LENGTH), "zstd"), np.uint8) for x, s in packed]).reshape(-1, SIDE + LENGTH)
            low, high = covered(around, left, right, ids)
            hit = np.flatnonzero(high >= 0)
            ids, keys = ids[hit], keys[hit]
            spans = np.stack([places[hit] - SIDE + low[hit], places[hit] - SIDE + high[hit] + LENGTH], axis=1)
        columns = list(zip(*_by_part(ids, keys, spans, buckets), strict=True)) or [()] * 4
        return pa.table({c: pa.array(x, t) for c, x, t in zip(("part", "ids", "keys", "spans"), columns, (pa.int64(), *[pa.binary()] * 3), strict=True)})

    def by_document(table: pa.Table) -> pa.Table:
        ids, keys, spans = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("ids", "keys", "spans"))
        order = np.lexsort((keys, ids))
        new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0))
        _, groups = _groups(np.cumsum(new), order)
        first = [k[0] for k in groups]
        return pa.table({"id": pa.array(ids[first]), "key": pa.array(keys[first]), "spans": pa.array([spans.reshape(-1, 2)[k].tobytes() for k in groups], pa.binary())})

    packed = rows.mapInArrow(spread, "bucket int, ids binary, keys binary, places binary, sides binary, around binary")
    found = packed.groupBy("bucket").applyInArrow(compare, "part long, ids binary, keys binary, spans binary")
    found = found.groupBy("part").applyInArrow(by_document, "id long, key long, spans binary")
    return found.groupBy("id").agg(F.collect_list(F.struct("key", "spans")).alias("spans"))


def _union(spans: np.ndarray) -> np.ndarray:
    """Spans joined where they overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], axis=1)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every document.

    Removes each byte of the UTF-8 text that lies in a string of 50 bytes which
    also starts in a document with a smaller doc_id, all judged on the input.
    ``kept`` is what remains, as bytes. NULL texts count as empty, rows without
    an id as last; rows with equal ids never match each other.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), row_key("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    volume, count = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = max(1, -(-(volume or 0) // BUCKET_BYTES))
    # leading bytes of some anchors cut the order of suffixes into about even ranges
    some = [r.text.encode()[:SCAN] for r in rows.sample(min(1.0, (20 * buckets + 50) / max(count, 1)), seed=1).select(F.substring("text", 1, 4000).alias("text")).collect()]
    own, place, _ = anchors(some)
    leads = np.sort(np.array([some[i][p: p + GRAM] for i, p in zip(own, place, strict=True)] or [b""], f"S{GRAM}"))
    splitters = np.unique(leads[np.arange(1, buckets) * len(leads) // buckets])

    placed = rows.repartition("id")
    shared = placed.join(_shared_anchors(rows, buckets), "id").select("doc_id", "id", "key", "text", "grams")  # the same columns as below, so that Spark moves the texts once
    joined = placed.join(_repeats(shared, splitters), "id", "left").select("doc_id", "key", "text", "spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            out: list[tuple] = []
            for key, text, spans in zip(batch.column("key").to_pylist(), _bytes(batch), batch.column("spans").to_pylist(), strict=True):
                own = b"".join(s["spans"] for s in spans or () if s["key"] == key)
                removed = _union(np.frombuffer(own, np.int64).reshape(-1, 2)) if own else np.zeros((0, 2), np.int64)
                edges = [0, *removed.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(text), len(text) - len(kept), len(removed), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return joined.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
