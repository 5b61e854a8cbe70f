"""Remove passages that repeat line by line, within and across documents.

Winnowing over line hashes: of every stretch of lines that holds ``run_words``
words, the line with the least hash is a fingerprint, so equal stretches have
equal ones. Fingerprints that stand in one place only rule their stretches out.
From the others a match is extended both ways, stretch by stretch, as far as
the same lines stand in a row at an earlier place, wherever that is, and the
later copy is deleted. All work is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgeflow.llm.common import join_counted, row_key, stored

RUN_WORDS = 25
_NO_ID = 2**63 - 1


def _lines(docs: DataFrame) -> DataFrame:
    """(id, key, line, at, hash, words, begin): the lines that have words; ``at`` numbers them, ``begin`` counts the words before."""
    words = lambda x: F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), row_key("doc_id", "text").alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    rows = rows.select("id", "key", "line", F.xxhash64("text").alias("hash"), words(F.col("text")).alias("words")).where("words > 0")
    rows = rows.repartition("id", "key").groupBy("id", "key", "line").agg(F.first("hash").alias("hash"), F.first("words").cast("long").alias("words"))
    order = Window.partitionBy("id", "key").orderBy("line")
    return rows.withColumn("at", F.row_number().over(order)).withColumn("begin", F.sum("words").over(order) - F.col("words"))


def _stretches(lines: DataFrame, run_words: int) -> DataFrame:
    """(id, key, at, n, gram, print, print_at): the shortest stretches of ``run_words`` words or more that begin or end at each line.

    A stretch has ``n`` lines from ``at`` on and ``gram`` as their hash. Its
    fingerprint is ``print``, the least hash of a line, which stands at ``print_at``.
    """
    lines = lines.withColumn("end", F.col("begin") + F.col("words"))
    document = Window.partitionBy("id", "key")

    def over(frame: WindowSpec) -> Column:
        return F.struct(F.min("at").over(frame).alias("at"), F.count("*").over(frame).alias("n"), F.sum("words").over(frame).alias("words"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("gram"), F.min(F.struct("hash", "at")).over(frame).alias("least"))

    both = lines.select("id", "key", "words", over(document.orderBy("begin").rangeBetween(0, run_words - 1)).alias("ahead"), over(document.orderBy("end").rangeBetween(1 - run_words, 0)).alias("back"))
    # without its last line, a stretch that is the shortest from its beginning too falls short; it is there already
    new = F.col("back.words") - F.col("words") >= run_words
    found = both.select("id", "key", F.explode(F.array("ahead", F.when(new, F.col("back")))).alias("stretch"))
    return found.where(F.col("stretch.words") >= run_words).select("id", "key", "stretch.at", "stretch.n", "stretch.gram", F.col("stretch.least.hash").alias("print"), F.col("stretch.least.at").alias("print_at"))


def repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """(id, key, removed): for documents with later copies of runs, the numbers (from 0) of the lines to delete, in order."""
    lines = stored(_lines(docs), "lines")
    stretches = stored(_stretches(lines, run_words), "line-stretches")
    place = F.struct("id", "key", "print_at")
    prints = stretches.groupBy("print").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("uses"))
    near = join_counted(stretches, stored(prints.where("first <> last").select("print", "uses"), "line-fingerprints"), "print", "uses").select("id", "key", "at", "n", "gram")
    near = stored(near, "line-matches")
    first = near.groupBy("gram").agg(F.min(F.struct("id", "key", "at")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = join_counted(near, stored(first, "line-runs"), "gram", "copies").where(F.struct("id", "key", "at") > F.col("first"))
    covered = later.select("id", "key", F.explode(F.sequence("at", (F.col("at") + F.col("n") - 1).cast("int"))).alias("at")).distinct()
    return lines.join(covered, ["id", "key", "at"], "left_semi").groupBy("id", "key").agg(F.sort_array(F.collect_list("line")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs of lines; adds ``n_lines`` and ``n_removed``.

    A run is one or more lines in a row that also stand in a row in a document
    with a smaller id, or earlier in the same one. Runs under ``run_words``
    words stay; all others are found whole. Every row is kept: a document of
    nothing but repeats keeps an empty text, and a NULL text stays NULL. Rows
    without an id count as last. Rows equal in id and text are the same
    document. Other columns stay; an ``n_chars`` column is brought up to date.
    """
    found = repeated_lines(docs, run_words).select(F.struct("id", "key").alias("_of"), "removed")
    own = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), row_key("doc_id", "text").alias("key"))
    # the input's columns travel in a struct, so that they can have any name
    rows = docs.select(F.struct(*docs.columns).alias("row"), own.alias("own"))
    joined = rows.join(found, F.col("own") == F.col("_of"), "left").select("row", "removed", F.split("row.text", "\n").alias("lines"))
    # one byte for each line up to the last removed one, so that each line is looked up in one step
    flags = F.expr("cast(array_join(transform(removed, (x, k) -> concat(repeat('0', x - if(k = 0, -1, removed[k - 1]) - 1), '1')), '') as binary)")
    joined = joined.withColumn("flags", flags)
    kept = F.expr("array_join(filter(lines, (x, i) -> substring(flags, i + 1, 1) != X'31'), '\n')")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns],
                         F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.greatest(F.lit(0), F.coalesce(F.size("removed"), F.lit(0))).alias("n_removed"))
