"""Compress vectors to codes of a few bytes: the nearest codebook entry for each of several equal parts.

Components are turned into whole numbers, so that every run gives the same
codebooks. Vectors are stored in blocks that hold, for each dimension, a
dictionary of its distinct numbers and one dictionary code for each vector.
The squared differences between a dictionary and all codebook entries are
worked out once for each block; the distance of a part is then looked up by
dictionary codes and added up over its dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import join_counted, stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components in a block, and vectors at most, so that dictionary codes take two bytes.
BLOCK, BLOCK_ROWS = 1 << 21, 1 << 16
#: Numbers from here on could overflow 64-bit distances.
LIMIT = 1 << 26

_BLOCKS = "ids array<long>, labels array<{}>, sizes binary, numbers binary, codes binary"


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)
    if np.abs(flat).max(initial=0) >= LIMIT:
        raise ValueError(f"components must lie within +-{LIMIT // SCALE}")
    return flat.astype(np.int64).reshape(-1, dims)


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """``vectors`` (id, vector, label) in blocks of dictionary codes."""
    most = max(1, min(BLOCK_ROWS, BLOCK // dims))
    schema = _BLOCKS.format(vectors.schema["label"].dataType.simpleString())

    def block(ids: pa.Array, labels: pa.Array, rows: np.ndarray) -> pa.RecordBatch:
        numbers, codes = zip(*(np.unique(x, return_inverse=True) for x in rows.T), strict=True)
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        return pa.RecordBatch.from_arrays([whole(ids), whole(labels), *(pa.array([b], pa.binary()) for b in (
            np.array([len(x) for x in numbers], np.int32).tobytes(), np.concatenate(numbers).tobytes(), np.array(codes, np.uint16).tobytes()))],
            ["ids", "labels", "sizes", "numbers", "codes"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, pa.Array, np.ndarray]] = []

        def joined() -> pa.RecordBatch:
            ids, labels, rows = zip(*held, strict=True)
            held.clear()
            return block(pa.concat_arrays(ids), pa.concat_arrays(labels), np.concatenate(rows))

        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                if held and sum(len(x[0]) for x in held) + part.num_rows > most:
                    yield joined()
                held.append((part.column(0), part.column(2), _matrix(part.column(1), dims)))
        if held:
            yield joined()

    return vectors.mapInArrow(run, schema)


def _nearest(row: dict, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(part, vector) arrays of the nearest entry and its squared distance; and each dimension's numbers.

    ``books`` has the axes entry and dimension. Ties go to the lower entry.
    """
    dims = books.shape[1]
    codes = np.frombuffer(row["codes"], np.uint16).reshape(dims, -1)
    numbers = np.split(np.frombuffer(row["numbers"], np.int64), np.cumsum(np.frombuffer(row["sizes"], np.int32))[:-1])
    best, far = np.zeros((PARTS, codes.shape[1]), np.int64), np.zeros((PARTS, codes.shape[1]), np.int64)
    for part in range(PARTS):
        distance = np.zeros((codes.shape[1], len(books)), np.int64)
        for d in range(part * dims // PARTS, (part + 1) * dims // PARTS):
            squares = (numbers[d][:, None] - books[:, d]) ** 2
            distance += squares[codes[d]]
        best[part] = distance.argmin(1)
        far[part] = distance.min(1)
    return best, far, [x[c] for x, c in zip(numbers, codes, strict=True)]


def _next_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    entries, dims = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((dims, entries), np.int64), np.zeros((dims, entries), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                best, _, numbers = _nearest(row, books)
                for d in range(dims):
                    own = best[d * PARTS // dims]
                    sums[d] += np.bincount(own, numbers[d], entries).astype(np.int64)  # a block's sums are exact as doubles
                    counts[d] += np.bincount(own, minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * entries)), pa.array(sums.ravel()), pa.array(counts.ravel())], ["cell", "total", "n"])

    out = books.copy()
    cells = blocks.select("sizes", "numbers", "codes").mapInArrow(run, "cell long, total long, n long")
    for r in cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        out[r.cell % entries, r.cell // entries] = int(r.total) // r.n
    return out


def compress_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every row of ``table`` (vec_id, label and ``vector``).

    ``code`` names the nearest codebook entry of each part, two hex digits
    each; ``error`` is the squared distance between the vector and these
    entries, in units of 1 / SCALE, and ``label_error`` its sum over all rows
    with the same label (NULL is a label of its own). Codebooks start as the
    vectors with the smallest ids, rows without an id last, and are refined
    ROUNDS times over all rows. Rows whose vector is NULL or holds a NULL or
    non-finite component are left out; repeated rows count as often as they
    occur. All vectors must have the same length, a multiple of PARTS.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), value.alias("vector"), "label").where(value.isNotNull() & finite)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    labels = table.schema["label"].dataType.simpleString()
    if not first:
        return rows.select(F.col("id").alias("vec_id"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    dims = len(first[0].vector)
    if not dims or dims % PARTS or not rows.where(F.size("vector") != dims).isEmpty():
        raise ValueError(f"vectors must all have the same length, a multiple of {PARTS}")
    blocks = stored(_blocks(rows, dims), "vector-blocks")
    books = _matrix(pa.array([r.vector for r in first], pa.list_(pa.float64())), dims)
    for _ in range(ROUNDS):
        books = _next_books(blocks, books)
    in_order = books.reshape(len(books), PARTS, -1).transpose(1, 0, 2)
    digest = hashlib.sha256(",".join(map(str, in_order.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.select(["sizes", "numbers", "codes"]).to_pylist()):
                best, far, _ = _nearest(row, books)
                text = best.T.astype(np.uint8).tobytes().hex()
                code = [text[i: i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[k].values, batch.column("labels")[k].values, pa.array(code), pa.array(far.sum(0))], ["vec_id", "label", "code", "error"])

    coded = stored(blocks.mapInArrow(encode, f"vec_id long, label {labels}, code string, error long"), "vector-codes")
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return join_counted(coded, totals, "label", "n").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
