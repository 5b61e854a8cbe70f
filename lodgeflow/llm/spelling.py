"""Group the spelling variants of words: words one edit apart, led by the form that is used most.

Two words one edit apart become equal when the edited letter is left out of
one or both. So every word is listed under itself and under what each of its
letters leaves when it goes, and words meet where these are equal. What few
letters can complete is limited, so no place grows with the number of words.
Those that meet are compared in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form is used at least this many times as often as its variant.
DOMINANCE = 2
#: Longer words are few; they meet where their first or last halves are equal.
LONG = 64
#: Distinct words that a task counts before it passes them on.
HELD = 300_000

#: A word is a run of Latin letters, from A to Z and from À to ÿ; only A to Z are lower-cased.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.full(LONG, _BASE, np.uint64))
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def letters(text: str) -> bytes:
    """The text's words in Latin-1, lower-cased, with a space for every other character; places stay as they are."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word of LEAST_LENGTH letters or more occurs in all texts, if LEAST_COUNT times or more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= LEAST_LENGTH}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(letters(text).split())
                if len(counts) > HELD:
                    yield counted()
        yield counted()

    words = docs.select("text").where("text is not null").mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _places(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of what is left of each without one of its letters, with the index of the word.

    A hash adds up a number for each letter and place, so that one without a letter follows from running totals.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    row = np.repeat(np.arange(len(words)), size)
    begin = np.cumsum(size) - size
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) * _MIX
    total = np.append(np.uint64(0), np.cumsum((code ^ code >> np.uint64(32)) * _POWERS[np.arange(len(row)) - begin[row]]))
    first, last = total[begin], total[begin + size]
    left = total[:-1] - first[row] + (last[row] - total[1:]) * _BACK
    new = np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))[: len(row)]  # any of equal neighbours leaves the same
    return np.append(last - first, left[new]).view(np.int64), np.append(np.arange(len(words)), row[new])


def _halves(word: str) -> list[int]:
    """Hashes of the first and last halves, by the size of the smaller word of a pair: an edit leaves one of them alone."""
    sizes = (len(word) - 1, len(word))
    return [xxhash.xxh64_intdigest(x) - (1 << 63) for n in sizes for x in (f"{n}<{word[: n // 2]}", f"{n}>{word[-(n // 2):]}")]


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n), a < b: all pairs of distinct ``words`` (word, n) that one inserted, deleted or replaced letter tells apart."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            short = np.array([k for k, w in enumerate(own) if len(w) <= LONG], np.int64)
            places, at = _places([own[k] for k in short])
            long = [(x, k) for k, w in enumerate(own) if len(w) >= LONG for x in _halves(w)]
            places = np.append(places, np.array([x for x, _ in long], np.int64))
            rows = pa.array(np.append(short[at], np.array([k for _, k in long], np.int64)))
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns), pa.array(places)], names=["word", "n", "place"])

    found = stored(words.select("word", "n").mapInArrow(describe, "word string, n long, place long"), "word-places")
    one = found.select("place", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = found.select("place", F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = one.join(other, "place").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return near.select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (text) that count_words finds.

    ``form`` is the most frequent word one edit away (on ties the first in
    code point order), if it occurs DOMINANCE times as often as the word or
    more, else NULL; ``root`` is where the forms lead from word to word, the
    word itself if it has none. ``n_near`` counts all words one edit away. NULL
    and empty texts have no words; repeated rows count as often as they occur.
    """
    words = stored(count_words(docs), "words")
    near = stored(near_words(words), "near-words")
    both = near.union(near.select("b", "b_n", "a", "a_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")))
    around = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(around, "word", "left")
    leads = F.coalesce(-F.col("best.less") >= DOMINANCE * F.col("n"), F.lit(False))
    rows = stored(joined.select("word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(leads, -F.col("best.less")).alias("form_n")), "word-forms")
    # every step at least doubles n, which bounds the way to the root; each round doubles the steps taken
    steps = math.log(max(rows.agg(F.max("n")).first()[0] or 1, 2), DOMINANCE)
    up = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        ahead = up.select(F.col("word").alias("at"), F.col("root").alias("further"))
        up = stored(up.join(ahead, F.col("root") == F.col("at"), "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return rows.join(up, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
