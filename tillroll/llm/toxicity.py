"""Toxicity of texts by two Kneser-Ney language models, one per class.

Both models predict a word's letters from up to five preceding ones, so that a
rare inflected or disguised expression still meets the statistics of its stem.
The toxic model is counted on toxic documents, the ordinary one on the others.
Counts are discounted, and what that frees backs off to shorter runs; runs of
one and two letters are counted over both classes together, so an expression
that neither class knows says nothing.

A word's evidence is its toxic minus its ordinary log-likelihood. A document is
judged by its evidence per word over the whole text, and by its two strongest
words, since a few insults can stand in thousands of harmless words. A logistic
regression turns these into a score; it learns on documents the models have not
counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import fold, labelled_texts, training_texts
from tillroll.llm.words import Letters, mix, text_slices, text_sums

#: The regression learns from a sample of at most this many documents of each class; the models count all.
ROWS_PER_CLASS = 10_000
DISCOUNT = 0.75
#: Runs up to this length are counted over both classes together.
SHARED = 2
#: Runs seen less often are left to the shorter ones.
LEAST_COUNT = 2
FEATURES = ("evidence", "strongest", "second")


class Table:
    """An exact lookup from runs of letters to numbers: keys in the order of their hashes, and where each bucket of hashes starts."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, first: np.ndarray):
        self.keys, self.values, self.first = keys, values, first

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        bits = max(1, len(keys).bit_length())
        bucket = cls._buckets(keys, bits)
        order = np.argsort(bucket, kind="stable")
        first = np.searchsorted(bucket[order], np.arange((1 << bits) + 1)).astype(np.int32)
        # one more value, so that a search that ends behind the last key has a place
        return cls(keys[order], np.append(values[order], 0).astype(np.float32), first)

    @staticmethod
    def _buckets(keys: np.ndarray, bits: int) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the value of those."""
        bucket = self._buckets(keys, (len(self.first) - 1).bit_length() - 1)
        at, stop = self.first[bucket], self.first[bucket + 1]
        seen, left = np.zeros(len(keys), bool), np.flatnonzero(at < stop)
        while len(left):
            seen[left] = self.keys[at[left]] == keys[left]
            left = left[~seen[left]]
            at[left] += 1
            left = left[at[left] < stop[left]]
        return seen, self.values[at]


def _lowest(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * n) - 1)


def _sum_by(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.stack([np.bincount(at, c, len(found)) for c in counts])


class ClassModels:
    """The difference of both classes' log-probabilities for every run of letters."""

    def __init__(self, runs: Table, backoff: Table):
        self.runs, self.backoff = runs, backoff

    @classmethod
    def counted(cls, grams: np.ndarray, counts: np.ndarray) -> ClassModels:
        """``counts``: one row for ordinary and one for toxic documents."""
        size = np.zeros(len(grams), int)
        for n in range(Letters.LETTERS):
            size[grams >> np.uint64(8 * n) > 0] = n + 1
        levels, above = {}, (np.zeros(0, np.uint64), np.zeros((2, 0)))
        for n in range(Letters.LETTERS, 0, -1):
            own = size == n
            keys = np.concatenate([grams[own], _lowest(above[0], n)])
            above = levels[n] = _sum_by(keys, np.concatenate([counts[:, own], above[1] > 0], axis=1))
        rows, backoffs, lower = [], [], None
        for n in range(1, Letters.LETTERS + 1):
            keys, count = levels[n]
            if n <= SHARED:
                count = np.stack([count.sum(axis=0)] * 2)
            contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.stack([np.bincount(at, c, len(contexts)) for c in count])
            kinds = np.stack([np.bincount(at, c > 0, len(contexts)) for c in count])
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            below = np.full((2, len(keys)), 1 / 256) if lower is None else lower[1][:, np.searchsorted(lower[0], _lowest(keys, n - 1))]
            chance = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[:, at] + back[:, at] * below
            lower = keys, chance
            if n > SHARED:
                rows.append((keys, np.log(chance[1] / chance[0])))
                backoffs.append((contexts, np.log(back[1] / back[0])))
        return cls(*(Table.of(*(np.concatenate(x) for x in zip(*pairs, strict=True))) for pairs in (rows, backoffs)))

    def evidence(self, letters: Letters) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each distinct word."""
        ratio, left = np.zeros(len(letters.grams)), np.arange(len(letters.grams))
        for n in range(Letters.LETTERS, SHARED, -1):
            at = left[letters.length[left] >= n]
            gram = _lowest(letters.grams[at], n)
            seen, value = self.runs.find(gram)
            known, back = self.backoff.find(gram >> np.uint64(8))
            ratio[at] += np.where(seen, value, np.where(known, back, 0))
            done = np.zeros(len(letters.grams), bool)
            done[at[seen]] = True
            left = left[~done[left]]
        return letters.per_word(ratio)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("label").to_numpy()
        for row, stop, words in text_slices(batch.column("text")):
            letters = Letters(words, words.hashes())
            toxic = np.repeat(label[row:stop], np.diff(words.first))
            times = [np.bincount(letters.word, toxic == x, len(letters.start)) for x in (0, 1)]
            size = np.diff(np.append(letters.start, len(letters.grams)))
            grams, counts = _sum_by(letters.grams, np.stack([np.repeat(t, size) for t in times]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (grams.view(np.int64), *counts)], names=["gram", "ordinary", "toxic"])


def _features(column: pa.Array, models: ClassModels) -> np.ndarray:
    """FEATURES of each text, all 0 for a text without words."""
    out = np.zeros((len(column), len(FEATURES)))
    for row, stop, words in text_slices(column):
        letters = Letters(words, words.hashes())
        evidence = models.evidence(letters)[letters.word]
        size = np.diff(words.first)
        filled = np.flatnonzero(size)
        if not len(filled):
            continue
        out[row:stop, 0] = text_sums(words, evidence) / np.maximum(size, 1)
        first = words.first[:-1][filled]
        text = np.repeat(np.arange(len(filled)), size[filled])
        for k in (1, 2):
            top = np.maximum.reduceat(evidence, first)
            out[row + filled, k] = np.maximum(top, 0)
            best = np.flatnonzero(evidence == top[text])
            evidence[best[np.unique(text[best], return_index=True)[1]]] = 0
    return out


def logistic_regression(rows: np.ndarray, label: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights, the constant last, by Newton steps with a light penalty; zeros without both classes."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds if 0 < label.sum() < len(label) else 0):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - label) + 0.1 * weights
        curve = (rows.T * (chance * (1 - chance))) @ rows + 0.1 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, evidence.

    ``labels`` has doc_id and ``toxic`` (0 or 1). Documents of fold 0
    (``held_out``) are never learned from; the models count all labelled
    documents of folds 1 to 3, and the regression weighs a sample of fold 4. ``score`` runs from 0 to 1,
    ``predicted`` is 1 from 0.5 on, ``evidence`` is the length-normalised
    log-likelihood ratio. Only the text is judged; a null or empty one is judged
    as a text without evidence. Without labels of both classes every score is
    0.5.
    """
    spark = docs.sparkSession
    counts = labelled_texts(docs, labels, "toxic", [1, 2, 3]).mapInArrow(_count, "gram long, ordinary double, toxic double")
    counts = counts.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = counts.where(F.col("ordinary") + F.col("toxic") >= LEAST_COUNT).toArrow()
    grams, *times = (counts[c].to_numpy() for c in ("gram", "ordinary", "toxic"))
    models = ClassModels.counted(grams.view(np.uint64), np.stack(times))
    shared = spark.sparkContext.broadcast([(t.keys, t.values, t.first) for t in (models.runs, models.backoff)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = ClassModels(*(Table(*arrays) for arrays in shared.value))
        for batch in batches:
            features = _features(batch.column("text"), models)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in features.T)], names=["key", *FEATURES])

    types = ", ".join(f"{c} double" for c in FEATURES)
    sample = training_texts(docs, labels, "toxic", rows_per_class)
    judged = sample.where("fold = 4").select("label", "text").mapInArrow(judge, f"key int, {types}").toArrow()
    weights = logistic_regression(np.column_stack([judged[c].to_numpy() for c in FEATURES]), judged["key"].to_numpy())
    total = sum((float(w) * F.col(c) for w, c in zip(weights, FEATURES, strict=False)), F.lit(float(weights[-1])))
    scored = docs.select("doc_id", "text").mapInArrow(judge, f"key long, {types}").withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"), "evidence").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
