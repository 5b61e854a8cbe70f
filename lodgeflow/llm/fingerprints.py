"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into short phrases by deterministic coin tossing, each
phrase gets a name that depends on its content alone, and the row of names is
cut again, level by level. Where to cut depends only on a few neighbours, so
two texts that share a passage share the names of the phrases inside it,
wherever the passage stands. A fingerprint holds the name of the whole text
and, for three levels, the least hashes of the phrase names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored

#: Levels whose phrases are sampled (about 6, 15 and 40 bytes long) and hashes kept of each.
SKETCH_LEVELS = (2, 3, 4)
SLOTS = 32
#: Bytes of text that are parsed at a time; a longer text is parsed alone.
CHUNK = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (multiply and fold twice)."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


#: A 64-bit name for each byte, and an odd factor for each place in a phrase.
_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_PLACES = _mix(np.arange(301, 365, dtype=np.uint64) * _ODD) | np.uint64(1)


def _toss(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: twice the lowest bit where a coin differs from its left neighbour, plus that bit.

    Equal neighbours get 16, so a run of one name is never cut inside.
    """
    left = np.empty_like(x)
    left[1:] = x[:-1]
    left[first] = ~x[first]
    differ = x ^ left
    low = differ & (~differ + np.uint8(1))
    return (np.bitwise_count(low - np.uint8(1)) << np.uint8(1)) + ((x & low) != 0)


def _starts(coins: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indices where phrases begin: the local maxima of the labels; ``first`` are the texts' first indices."""
    labels = _toss(_toss(coins, first), first)
    cut = np.empty(len(labels), bool)
    cut[1:] = labels[1:] > labels[:-1]
    cut[:-1] &= labels[:-1] > labels[1:]
    cut[np.append(first[1:], len(labels)) - 1] = False
    cut[first] = True
    return np.flatnonzero(cut)


def _phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases, and where each text begins among them."""
    at = _starts(names.astype(np.uint8), first)
    place = np.arange(len(names), dtype=np.uint32)
    place -= np.repeat(at.astype(np.uint32), np.diff(np.append(at, len(names))))
    if names.dtype == np.uint8:
        names = _BYTES[names]
    return _mix(np.add.reduceat(names * _PLACES[np.minimum(place, 63)] ^ place, at)), np.searchsorted(at, first)


def _sketch(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the least hash in every slot; a slot that no phrase falls in stays at its largest value."""
    texts = len(first)
    out = np.full(texts * SLOTS, 0xFFFF, np.uint16)
    owner = np.repeat(np.arange(texts), np.diff(np.append(first, len(names))))
    slot = owner.astype(np.uint64) * np.uint64(SLOTS) + (names >> np.uint64(59))
    found = np.sort((slot << np.uint64(40)) | (names & np.uint64((1 << 40) - 1)))
    slot = found >> np.uint64(40)
    lead = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
    out[slot[lead]] = np.minimum(found[lead] & np.uint64(0xFFFF), np.uint64(0xFFFE))
    return out.reshape(texts, SLOTS)


def _parse(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole-text names and sketches (texts, levels, slots) of texts that are not empty."""
    sizes = np.array([len(t) for t in texts])
    first = np.append(0, np.cumsum(sizes)[:-1])
    names = np.frombuffer(b"".join(texts), np.uint8)
    root = np.zeros(len(texts), np.uint64)
    sketch = np.empty((len(texts), len(SKETCH_LEVELS), SLOTS), np.uint16)
    alive, level = np.arange(len(texts)), 0
    while len(alive):
        names, first = _phrases(names, first)
        level += 1
        if level in SKETCH_LEVELS:
            sketch[:, SKETCH_LEVELS.index(level)] = _sketch(names, first)
        if level >= max(SKETCH_LEVELS):  # texts of one phrase are done; until here they are named on
            count = np.diff(np.append(first, len(names)))
            done = count == 1
            root[alive[done]] = names[first[done]]
            keep = np.repeat(~done, count)
            alive, names, count = alive[~done], names[keep], count[~done]
            first = np.append(0, np.cumsum(count)[:-1]) if len(count) else count
    return _mix(root + sizes.astype(np.uint64) * _ODD), sketch


def parse_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names (uint64) and sketches of any texts; an empty text has name 0 and an empty sketch."""
    root = np.zeros(len(texts), np.uint64)
    sketch = np.full((len(texts), len(SKETCH_LEVELS), SLOTS), 0xFFFF, np.uint16)
    batch, size = [], 0
    for i, text in enumerate(texts):
        if text:
            batch.append(i)
            size += len(text)
        if batch and (size >= CHUNK or i == len(texts) - 1):
            root[batch], sketch[batch] = _parse([texts[j] for j in batch])
            batch, size = [], 0
    if batch:
        root[batch], sketch[batch] = _parse([texts[j] for j in batch])
    return root, sketch


def to_text(root: np.ndarray, sketch: np.ndarray) -> list[str]:
    """Fingerprints as text: 16 hex digits of the whole text's name, then 4 for each slot."""
    body = sketch.reshape(len(root), -1).astype(">u2")
    return [f"{int(r):016x}{b.tobytes().hex()}" for r, b in zip(root, body, strict=True)]


def likeness(root_a: np.ndarray, a: np.ndarray, root_b: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common content, 0 to 1: 1 for equal texts, else the mean over the levels.

    On each level the share of equal slots estimates the common phrases j
    among all phrases of both texts; 2j / (1 + j) is what they hold in common
    of the average text.
    """
    used = (a != 0xFFFF) | (b != 0xFFFF)
    same = ((a == b) & used).sum(-1) / np.maximum(used.sum(-1), 1)
    return np.where(root_a == root_b, 1.0, np.minimum((2 * same / (1 + same)).mean(-1), 0.999))


def fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` (NULL counts as empty) to every row; no shuffle."""
    schema = docs.withColumn(out, F.lit("")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != out),
                                              pa.array(to_text(*parse_texts(texts)), pa.string())],
                                             [*(c for c in batch.schema.names if c != out), out])

    return docs.mapInArrow(run, schema)


_EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_EDGE = ", part int, place int, text string"


def _compare(ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    """The result columns for texts and the texts that follow them."""
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following, strict=True)]
    own, next_, new = ([t.encode() for t in x] for x in (texts, following, edited))
    (r, s), (er, es) = parse_texts(own), parse_texts(new)
    if len(own) > 1 and own[1:] == next_[:-1]:  # all but the last following text are parsed already
        nr, ns = parse_texts(next_[-1:])
        nr, ns = np.append(r[1:], nr), np.concatenate([s[1:], ns])
    else:
        nr, ns = parse_texts(next_)
    return {"doc_id": ids, "n_chars": [len(t) for t in texts], "edited_sha256": [hashlib.sha256(t).hexdigest() for t in new],
            "fingerprint": to_text(r, s), "edited_fingerprint": to_text(er, es),
            "near_edited": likeness(r, s, er, es), "near_next": likeness(r, s, nr, ns)}


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How far fingerprints hold when a text changes: every text beside an edited text and the next one.

    In the edited text the last quarter of the code points (rounded down) is
    replaced by the first as many of the next document in ascending
    ``doc_id``; the first document follows the last. Texts move once, range
    partitioned by id; only the first and last text of each partition are
    stored for the neighbours across partitions. NULL texts count as empty,
    NULL ids come first, rows with equal ids are ordered by text, and a single
    row follows itself. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    names = [c.strip().split(" ")[0] for c in (_EDITED + _EDGE).split(",")]
    types = pa.schema([pa.field(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}[c.strip().split(" ")[1]])
                       for n, c in zip(names, (_EDITED + _EDGE).split(","), strict=True)])

    def edge(place: int, doc_id, text: str) -> pa.RecordBatch:
        row = {"doc_id": doc_id, "part": TaskContext.get().partitionId(), "place": place, "text": text}
        return pa.RecordBatch.from_pylist([row], types)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, begun = 0, False
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if not begun:
                    begun = True
                    yield edge(0, doc_id, text)
                held.append((doc_id, text))
                size += len(text)
                if size > CHUNK * 8 and len(held) > 1:
                    yield made(held)
                    held, size = held[-1:], len(text)
        if held:
            if len(held) > 1:
                yield made(held)
            yield edge(1, *held[-1])

    def made(held: list[tuple]) -> pa.RecordBatch:
        texts = [t for _, t in held]
        found = _compare([i for i, _ in held[:-1]], texts[:-1], texts[1:])
        return pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) if f.name in found else pa.nulls(len(held) - 1, f.type) for f in types], schema=types)

    parts = stored(rows.mapInArrow(run, _EDITED + _EDGE), "fingerprints")
    edges = parts.where("place is not null")
    heads = edges.where("place = 0").select("part", F.col("text").alias("head"))
    order = [r.part for r in heads.select("part").orderBy("part").collect()]  # one number for each partition
    after = edges.sparkSession.createDataFrame(list(zip(order, order[1:] + order[:1], strict=True)), "part int, next_part int")
    tails = edges.where("place = 1").select("part", "doc_id", "text").join(after, "part")
    tails = tails.join(heads.withColumnRenamed("part", "next_part"), "next_part").select("doc_id", "text", "head")

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, head in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                yield pa.RecordBatch.from_pydict({k: list(v) for k, v in _compare([doc_id], [text], [head]).items()}, pa.schema(list(types)[:7]))

    return parts.where("place is null").drop("part", "place", "text").unionByName(tails.mapInArrow(ends, _EDITED))
