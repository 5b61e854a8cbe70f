"""Mix text sources to target weights.

The words of each source are packed into blocks of fixed length. A plan says
how many blocks of each source go into each output shard; the source's slots
run through a pseudorandom permutation of its block numbers, and the blocks
are then joined by number. Only the plan, which has one row for each shard and
source, is made on the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import WORD, row_key, running_total, stored

WEIGHTS = (5.0, 2.0, 1.0)
#: Words in a block, and blocks in an output shard (about 200 MB of text).
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 18


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and what is cut off goes to the others by weight."""
    shares, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            shares[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def draw_shards(quotas: np.ndarray, shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws by what each source has left, so that the totals are the quotas."""
    rng, left, rows = np.random.default_rng(seed), quotas.astype(np.int64).copy(), []
    while left.sum():
        counts, want = np.zeros_like(left), min(shard_blocks, int(left.sum()))
        while want:
            rest = left - counts
            counts += np.minimum(rng.multinomial(want, rest / rest.sum()), rest)
            want = min(shard_blocks, int(left.sum())) - int(counts.sum())
        rows.append(counts)
        left -= counts
    return np.array(rows, np.int64).reshape(len(rows), len(quotas))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index below its size to another one, one to one for each (size, key).

    A four-round Feistel cipher over the next even number of bits, applied
    again while the result is not below the size.
    """
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in np.unique(size)], np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    key, size = key.astype(np.uint64), size.astype(np.uint64)
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        high, low = out[todo] >> h, out[todo] & m
        for step in range(1, 5):
            x = (low + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)) * np.uint64(0xD6E8FEB86659FD93)
            high, low = low, high ^ ((x ^ (x >> np.uint64(31))) >> np.uint64(17) & m)
        out[todo] = high << h | low
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@dataclass
class Mix:
    """``sizes``: a row for each row of the documents (doc_id, key, source, size, source_size, target).
    ``blocks``: (shard, slot, source_no, block, epoch, words), the words that each slot takes from the start of its block.
    ``pieces``: (shard, slot, epoch, doc_id, key, from_word, to_word), the words of documents in these blocks."""

    sizes: DataFrame
    blocks: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 17) -> Mix:
    """Plan a mix of ``total`` times all words, in which no word comes more than ``most`` (a whole number) times.

    Sources in code point order, NULL last, take the weights in turn. A
    source's slots go through all its blocks before any comes again, so its
    words come within one of the target. Equal seeds and documents give equal
    mixes. NULL or empty texts have size 0 and are never taken; rows equal in
    id and text are counted as one text each and share what is taken evenly.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("key"), F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    sources = sorted(sizes.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.source is None, r.source or ""))
    words = [r.n for r in sources]
    targets = share_out(words, [weights[i % len(weights)] for i in range(len(words))], total * sum(words), most)
    table = spark.createDataFrame([(i, r.source, r.n, t) for i, (r, t) in enumerate(zip(sources, targets, strict=True))],
                                  "source_no int, source string, source_size long, target double")
    sizes = sizes.join(table, sizes.source.eqNullSafe(table.source)).drop(table.source)

    n, take = np.array(words, np.int64), np.array([round(t) for t in targets], np.int64)
    per_pass = -(-n // block_words)
    passes, rest = np.divmod(take, np.maximum(n, 1))
    quotas = passes * per_pass + -(-rest // block_words)
    draws = draw_shards(quotas, shard_blocks, seed)
    begin = np.cumsum(draws, axis=0) - draws
    shard, source = np.nonzero(draws)
    plan = pd.DataFrame({"shard": shard, "source_no": source, "first": begin[shard, source], "n": draws[shard, source],
                         "source_words": n[source], "take": take[source]})
    plan = spark.createDataFrame(plan, "shard long, source_no int, first long, n long, source_words long, take long")
    plan = plan.withColumn("run", F.explode(F.expr("sequence(first, first + n - 1, 4096L)"))).repartition("shard", "source_no", "run")
    slots = plan.withColumn("slot", F.explode(F.expr("sequence(run, least(run + 4095, first + n - 1))")))

    @F.pandas_udf("long")
    def block_at(place: pd.Series, full: pd.Series, source_no: pd.Series, epoch: pd.Series) -> pd.Series:
        inside = (place < full).to_numpy()
        out = place.to_numpy().copy()
        key = (source_no * 8191 + epoch + seed * 131_071).to_numpy()
        out[inside] = permuted(out[inside], full.to_numpy()[inside], key[inside])
        return pd.Series(out)

    per = F.expr(f"(source_words + {block_words - 1}) div {block_words}")
    slots = slots.withColumn("epoch", F.floor(F.col("slot") / per))
    slots = slots.withColumn("place", F.col("slot") - F.col("epoch") * per)
    taken = F.least(F.lit(block_words), F.col("take") - F.col("epoch") * F.col("source_words") - F.col("place") * block_words)
    # a source's short last block keeps its place, so that all slots before the last take whole blocks
    blocks = slots.select("shard", "slot", "source_no", "epoch", taken.alias("words"),
                          block_at("place", F.expr(f"source_words div {block_words}"), "source_no", "epoch").alias("block"))

    blocks = stored(blocks, "mix-blocks")
    spans = running_total(stored(sizes.where("size > 0").select("source_no", "doc_id", "key", "size"), "spans"),
                          ["source_no"], ["doc_id", "key"], F.col("size"), "begin")
    spans = spans.withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")))
    spans = spans.withColumn("shift", F.col("block") * block_words - F.col("begin"))
    joined = blocks.join(spans.hint("merge"), ["source_no", "block"]).select(
        "shard", "slot", "epoch", "doc_id", "key", F.greatest(F.lit(0), "shift").alias("from_word"),
        F.least("size", F.col("shift") + F.col("words")).alias("to_word"))
    return Mix(sizes, blocks, joined.where("to_word > from_word"))


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken), in words, repeats counted."""
    mix = mix_sources(docs)
    taken = mix.pieces.groupBy("doc_id", "key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("all_taken"))
    copies = mix.sizes.groupBy("doc_id", "key").agg(F.count("*").alias("copies"))
    shared = taken.join(copies, F.expr("true") & taken.doc_id.eqNullSafe(copies.doc_id) & (taken.key == copies.key)).select(
        taken.doc_id.alias("d"), taken.key.alias("k"), (F.col("all_taken") / F.col("copies")).cast("long").alias("taken"))
    return mix.sizes.join(shared, mix.sizes.doc_id.eqNullSafe(F.col("d")) & (mix.sizes.key == F.col("k")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def _cut(text: str, spans: list[tuple[int, int]], word: re.Pattern) -> str:
    """The text from each span's first word to its last; spans are joined by line ends."""
    at = [m.span() for m in word.finditer(text)]
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    if merged == [[0, len(at)]]:
        return text
    return "\n".join(text[at[a][0]: at[b - 1][1]] for a, b in merged)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document comes once for each pass over its source that takes some of its
    words, with the text of these words; one that the mix leaves out is gone,
    and one without words stays as it is.
    """
    mix = mix_sources(docs, **options)
    word = re.compile(WORD)

    @F.pandas_udf("string")
    def cut(text: pd.Series, size: pd.Series, taken: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if n == k else _cut(t, [(s["a"], s["b"]) for s in x], word) for t, n, k, x in zip(text, size, taken, spans, strict=True)])

    span = F.struct(F.col("from_word").alias("a"), F.col("to_word").alias("b"))
    copies = mix.pieces.groupBy("doc_id", "key", "epoch").agg(F.collect_list(span).alias("_spans"), F.sum("to_word").alias("_to"), F.sum("from_word").alias("_from"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "_spans", (F.col("_to") - F.col("_from")).alias("_taken"))
    # the input's columns travel in a struct, so that they can have any name
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own"), row_key("doc_id", "text").alias("own_key"))
    size = F.regexp_count("text", F.lit(WORD))
    joined = rows.join(copies, F.col("own").eqNullSafe(F.col("_id")) & (F.col("own_key") == F.col("_key")))
    out = joined.select("row", cut("row.text", F.regexp_count("row.text", F.lit(WORD)), "_taken", "_spans").alias("cut"))
    new = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    out = out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    return out.unionByName(docs.where(F.coalesce(size, F.lit(0)) == 0))
