"""Text quality by supervised subword embeddings.

Every word and every run of four letters in it hashes to one of ``BUCKETS``
learned vectors; a word that repeats the one before it adds one shared vector
for such pairs. A document is the average of its vectors, and a softmax over two
classes judges it. Numpy trains vectors and softmax together by stochastic
gradient descent on a bounded sample of labelled documents.

For two classes the softmax only needs the difference of both classes' outputs,
which is a sum over the document's buckets. So scoring looks up one number per
bucket instead of a vector, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import fold, training_texts
from tillroll.llm.words import Letters, Words, mix, text_slices, text_sums

#: The classifier learns from at most this many documents of each class.
ROWS_PER_CLASS = 4_000
BUCKETS, DIMENSIONS = 1 << 17, 12
#: Gradient steps, over as many passes as that takes.
STEPS, RATE = 32_000, 0.5
GRAM = 4
REPEATED = 0


def _buckets(values: np.ndarray) -> np.ndarray:
    return (mix(values) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


class _Features:
    """Buckets of the distinct words' letter runs and of the words, and where words repeat."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        self.letters = Letters(words, hashes)
        self.runs = self.letters.length >= GRAM
        self.run = _buckets(self.letters.grams & np.uint64((1 << 8 * GRAM) - 1))
        self.word = _buckets(hashes)
        self.repeated = np.zeros(len(hashes), bool)
        self.repeated[1:] = hashes[1:] == hashes[:-1]
        self.repeated[words.first[:-1][np.diff(words.first) > 0]] = False
        self.run_count = self.letters.per_word(self.runs.astype(float))[self.letters.word]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct buckets and their shares."""
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for row, _, words in text_slices(batch.column("text")):
            of = _Features(words)
            ends = np.append(of.letters.start, len(of.run))
            rows = []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                distinct, times = np.unique(of.letters.word[a:b], return_counts=True)
                size = ends[distinct + 1] - ends[distinct]
                at = np.repeat(ends[distinct] - np.cumsum(size) + size, size) + np.arange(size.sum())
                weight = np.repeat(times, size) * of.runs[at]
                ids = np.concatenate([of.run[at], of.word[a:b], [REPEATED]])
                weight = np.concatenate([weight, np.ones(b - a), [of.repeated[a:b].sum()]])
                total = np.bincount(ids, weight, BUCKETS)
                ids = np.flatnonzero(total)
                rows.append({"label": labels[row + i], "ids": ids, "shares": total[ids] / max(1, total.sum())})
            yield pa.RecordBatch.from_pylist(rows, schema=_BAG)


_BAG = pa.schema([("label", pa.int32()), ("ids", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Each bucket's push towards label 1, and the constant, learned by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    vectors = (rng.random((BUCKETS, DIMENSIONS), np.float32) - 0.5) / DIMENSIONS
    output, constant = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    for done in range(STEPS if len(bags) else 0):
        if done % len(bags) == 0:
            order = rng.permutation(len(bags))
        i = order[done % len(bags)]
        ids, shares = bags[i]
        rate = np.float32(RATE * (1 - done / STEPS))
        own = vectors[ids]
        mean = shares @ own
        score = output @ mean + constant
        score = np.exp(score - score.max())
        wrong = score / score.sum()
        wrong[labels[i]] -= 1
        step = wrong @ output
        output -= rate * wrong[:, None] * mean
        constant -= rate * wrong
        # rare buckets learn as fast as frequent ones: steps follow the square root of a share
        vectors[ids] = own - rate * np.sqrt(shares)[:, None] * step
    return vectors @ (output[1] - output[0]), float(constant[1] - constant[0])


def quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and ``quality`` (0 or 1). Documents of fold 0
    (``held_out``) are never learned from. ``score`` runs from 0 to 1,
    ``predicted`` is 1 from ``least`` on. Only the text is judged; a null or
    empty one gets the score of a document that says nothing. Without labels
    every score is 0.5.
    """
    sample = training_texts(docs, labels, "quality", rows_per_class).select("text", "label")
    bags = sample.mapInArrow(_bags, "label int, ids array<int>, shares array<float>").toArrow().combine_chunks()
    columns = [bags[c].combine_chunks() for c in ("ids", "shares")]
    cuts = np.append(0, np.cumsum(columns[0].value_lengths().to_numpy(zero_copy_only=False)))
    ids, shares = (c.flatten().to_numpy(zero_copy_only=False) for c in columns)
    each = [(ids[a:b], shares[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    push, constant = train(each, bags["label"].to_numpy())
    learned = docs.sparkSession.sparkContext.broadcast(push)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        push = learned.value
        for batch in batches:
            score = np.full(batch.num_rows, constant)
            for row, stop, words in text_slices(batch.column("text")):
                of = _Features(words)
                total = of.letters.per_word(push[of.run] * of.runs)[of.letters.word] + push[of.word] + push[REPEATED] * of.repeated
                score[row:stop] += text_sums(words, total) / np.maximum(1, text_sums(words, of.run_count + 1 + of.repeated))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-score)))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
