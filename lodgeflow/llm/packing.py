"""Pack tokenised documents into training sequences of fixed capacity.

Best-fit packing is planned over the histogram of lengths, which has no more
entries than the capacity however many documents there are. The plan says
which ranks of each length go where, and the documents take their slots by a
join on length and rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.common import running_total, stored

CAPACITY = 2048
#: Words whose ids a task remembers.
REMEMBERED = 600_000


class WordIds(dict):
    """Token ids of words as little-endian bytes.

    For tokenizers that lower-case, drop white space, and split letters from
    the marks behind them: a text's ids are then its words' ids in a row, and
    few different words need the tokenizer itself.
    """

    MARKS = b".,;:!?#$%&*"

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode, self.model = tokenizer.encode, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word.rstrip(self.MARKS)
        text = letters.decode()
        if letters != word and text[-1:].isalpha():
            ids = self[letters] + self[word[len(letters):]]
        elif letters == word and text.isalpha() and "\u03a3" not in text and (low := text.lower()) != text:  # a capital sigma's small form depends on its place
            ids = self[low.encode()]
        elif letters == word and letters.isalpha():  # plain small letters need no normalising or splitting
            ids = np.array([t.id for t in self.model.tokenize(text)], "<u4").tobytes()
        else:
            ids = np.array(self.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every document.

    ``tokenizer`` is the text of a tokenizer file of the kind that `WordIds`
    describes. A document is its ids and ``end_id``; NULL counts
    as empty. Documents longer than ``capacity`` are cut every ``capacity`` ids.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(Tokenizer.from_str(tokenizer)), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.of(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces of each length).

    Returns (length, first_rank, n, first_sequence, offset): the n pieces of
    this length from first_rank on go to as many sequences in a row, each at
    the offset. Sequences with equal room are handled together.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, space = 0, counts[length], length
        while left:
            while space <= capacity and not room[space]:
                space += 1
            if space <= capacity:
                first, many = room[space].pop()
                free = space
            else:
                first, many, free = opened, left, capacity
            each = min(free // length, left)
            used = min(many, left // each)  # these take `each` pieces; what is left over comes round again
            for k in range(each):
                plan.append((length, rank + k * used, used, first, capacity - free + k * length))
            rank, left = rank + each * used, left - each * used
            room[free - each * length].append((first, used))
            if free == capacity and first == opened:
                opened += used
            elif many > used:
                room[free].append((first + used, many - used))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a stored table with doc_id, piece and length)."""
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), "length long, first_rank long, n long, first_sequence long, offset long")
    plan = plan.withColumn("k", F.explode(F.expr("sequence(0L, n - 1, 4096L)"))).repartition("length", "first_rank", "k")
    slots = plan.withColumn("k", F.explode(F.expr("sequence(k, least(k + 4095, n - 1))"))).select(
        "length", (F.col("first_rank") + F.col("k")).alias("rank"), (F.col("first_sequence") + F.col("k")).alias("sequence_id"), "offset")
    ranked = running_total(pieces, ["length"], ["doc_id", "piece"], F.lit(1), "rank")
    return ranked.hint("merge").join(slots, ["length", "rank"]).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise all documents and pack their pieces: one row for each piece with its sequence and its place there.

    An empty table gives an empty result; rows that share an id are packed each.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)
