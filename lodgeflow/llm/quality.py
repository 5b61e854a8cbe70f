"""Text quality as a sparse ensemble of rules.

Trees over simple text statistics propose rules, each the conjunction of the
splits on a path from the root. A logistic regression with an L1 penalty gives
most rules no weight, and the others become one Spark column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import WORD, stored

#: Labelled rows that a model is fitted on at most, taken in the order of a hash of their ids.
TRAIN_ROWS = 50_000
#: (statistic, at most or above, threshold)
Split = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    chars, words = F.length(text).cast("double"), count(WORD)
    per_char, per_word = F.greatest(chars, F.lit(1.0)), F.greatest(words, F.lit(1.0))
    return {
        "words": words,
        "word_length": chars / per_word,
        "line_words": words / (count("\n") + 1),
        "capitals": count(r"\p{Lu}") / per_char,
        "digits": count(r"\p{N}") / per_char,
        "stops": count(r"[.,]") / per_word,
        "symbols": count(r"[^\p{L}\p{N}\s.,]") / per_char,
        "again": count(r"(?<!\S)(\S++)\s(?=\1(?!\S))") / per_word,  # words that come twice in a row
        "short_words": count(r"(?<!\S)\p{L}{1,3}+(?!\S)") / per_word,
    }


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics as columns ``stat_*``.

    They come out of a generator of one row, which Spark does not merge with
    what uses them; otherwise every rule would count through the text again.
    """
    stats = F.struct(*(v.alias(f"stat_{k}") for k, v in statistics(F.col(text)).items()))
    return docs.select("*", F.inline(F.array(stats)))


@dataclass
class RuleModel:
    """Weighted rules; each holds for texts that meet all its splits."""

    base: float
    rules: list[tuple[float, tuple[Split, ...]]]

    def score(self) -> Column:
        """The probability of label 1, over the columns that `with_statistics` adds."""
        total = F.lit(self.base)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Split, ...]) -> Column:
    met = F.lit(True)
    for name, at_most, threshold in rule:
        met = met & (F.col(name) <= threshold if at_most else F.col(name) > threshold)
    return met


def _paths(node, names: list[str], path: tuple[Split, ...] = ()) -> Iterator[tuple[Split, ...]]:
    """The splits from the root to every other node of a tree; a later split on the same side of a statistic replaces the earlier."""
    if path:
        yield tuple(sorted({(n, side): (n, side, t) for n, side, t in path}.values()))
    if node.subtreeDepth() > 0:
        split = node.split()
        for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
            yield from _paths(child, names, (*path, (names[split.featureIndex()], at_most, split.threshold())))


def fit_rules(rows: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleModel:
    """Fit a model on rows with statistics and a 0/1 label.

    Without rows every text scores 0.5; with labels of one kind only, all
    texts score close to it.
    """
    names = [c for c in rows.columns if c.startswith("stat_")]
    counts = {int(r[label]): r["count"] for r in rows.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleModel(math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)), [])
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, seed=seed).fit(table)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return RuleModel(math.log(counts[1] / counts[0]), [])
    met = rows.select(label, F.array(*(holds(r).cast("double") for r in rules)).alias("met"))
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100)
    fitted = lasso.fit(met.select(label, array_to_vector("met").alias("features")))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), [(float(w), r) for w, r in zip(weights, rules, strict=True) if abs(w) > 1e-6])


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a row's label is kept for testing: a third of the ids, by checksum."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> RuleModel:
    """Learn ``labels.quality`` from at most ``train_rows`` labelled documents; rows that are held out are not read.

    The rows are chosen by id before any text is read, so the work of fitting
    stays the same however many documents there are.
    """
    known = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", F.col("quality").cast("double").alias("quality"))
    known = known.join(docs.select("doc_id"), "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(train_rows)
    train = docs.select("doc_id", "text").join(stored(known, "quality-labels"), "doc_id")
    return fit_rules(stored(with_statistics(train).drop("doc_id", "text"), "quality-train"), "quality")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; higher scores mean better text.

    Only statistics of the text enter a score. NULL texts score as empty ones.
    """
    score = fit_quality(docs, labels).score()
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their columns as they are."""
    rows = with_statistics(docs.select("text", F.struct("*").alias("document")))
    return rows.where(fit_quality(docs, labels).score() >= least).select("document.*")
