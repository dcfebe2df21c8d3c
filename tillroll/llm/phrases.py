"""Collocations: phrases whose words stand together far more often than apart, by relational mining.

Texts are pieces between punctuation marks and line breaks. The occurrences of
phrases of one length are a table with one row per text: the sorted positions
where they start, and a hash of each phrase. No phrase crosses the end of a
piece. Merging each position with the next one gives the occurrences one word
longer; grouping counts them, and a
semi-join keeps the frequent ones before the next length: a longer phrase can
only be frequent if its parts are. Texts stay whole, so only counts are
shuffled, and every length is written once in the order of its texts.

The semi-join tests hashes against a bit table of fixed size, which keeps all
frequent phrases and few others. What is left is at last counted by its words.
Only within a slice of about four megabytes do 64-bit hashes stand for phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bit_filter import bit_table, passes
from tillroll.llm.words import SLICE_BYTES, Words, mix, text_slices
from tillroll.workspace import staged

LONGEST = 5
#: Phrases and their parts occur at least this often.
LEAST_COUNT = 100
NO_LANGUAGE = "und"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What ends a piece, besides the line breaks and page breaks from line feed to carriage return.
_MARKS = b".,;:!?"
_WORD = r"[^\x20\x09-\x0D.,;:!?]++"
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(_MARKS)] = 0x0A
_BREAK = np.zeros(256, bool)
_BREAK[0x0A:0x0E] = True


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n): all words of ``docs`` (lang, text), with A to Z in lower case."""
    each = docs.select("lang", F.explode(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).alias("word"))
    # most words are written in one way, so case is settled after counting
    cased = each.groupBy("lang", "word").agg(F.count("*").alias("n"))
    return cased.groupBy("lang", F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _plain_parts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """A text column in parts of about ``SLICE_BYTES`` with their first rows; marks are written as line breaks, null as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, raw = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    row = 0
    while raw is not None and row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        plain = pa.py_buffer(_PLAIN[np.frombuffer(raw, np.uint8)[offsets[row] : offsets[stop]]])
        yield row, pa.Array.from_buffers(pa.large_string(), stop - row, [None, pa.py_buffer(offsets[row : stop + 1] - offsets[row]), plain])
        row = stop


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of a batch (salt, text): first row, words, the left word of each neighbouring pair, the text of each word, the pairs' hashes."""
    salt = batch.column("salt").to_numpy().view(np.uint64)
    for first, part in _plain_parts(batch.column("text")):
        for row, _, words in text_slices(part):
            if len(words.start) < 2:
                continue
            of_text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            # every second stretch is a gap: from the end of a word to the start of the next
            edges = np.stack([words.end[:-1], words.start[1:]], axis=1).ravel()
            broken = np.maximum.reduceat(_BREAK[words.data], edges)[::2]
            left = np.flatnonzero((of_text[1:] == of_text[:-1]) & ~broken)
            hashes = words.hashes()
            yield first + row, words, left, of_text, mix((hashes[left] ^ salt[first + row + of_text[left]]) * np.uint64(3) + hashes[left + 1])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, _, _, key in _pairs(batch):
            key, n = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])


def _phrases(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that start at the words ``first``, joined by spaces."""
    parts = []
    for which in (first + k for k in range(size)):
        length = words.end[which] - words.start[which]
        offsets = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(words.start[which] - offsets[:-1], length) + np.arange(offsets[-1])
        parts.append(pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[at])]))
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _frequent(counts: DataFrame, least_count: int) -> np.ndarray:
    """The frequent hashes of ``counts`` (key, n) as a bit table."""
    return bit_table(counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _merge(text: np.ndarray, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join sorted occurrences with those at the next position of their text: which ones have such a neighbour, and both as one hash."""
    here = np.flatnonzero((text[1:] == text[:-1]) & (at[1:] == at[:-1] + 1))
    return here, mix(key[here] * np.uint64(3) + key[here + 1])


def _relation(text: np.ndarray, at: np.ndarray, key: np.ndarray, texts: int) -> pa.RecordBatch:
    """Occurrences as one row per text that has some."""
    size = np.bincount(text, minlength=texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(size[size > 0])]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (at.astype(np.int32), key.view(np.int64))]
    return pa.RecordBatch.from_arrays(lists, names=["at", "key"])


_RELATION = "at array<int>, key array<long>"


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n) of the phrases of two to ``longest`` words that occur ``least_count`` times in ``docs`` (lang, text)."""
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select("lang", F.xxhash64("lang").alias("salt"), "text")
    known = [share(_frequent(docs.select("salt", "text").mapInArrow(_count_pairs, "key long, n long"), least_count))]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, left, of_text, key in _pairs(batch):
                kept = passes(key, known[0].value)
                yield _relation(of_text[left][kept], left[kept], key[kept], len(words.first) - 1)

    def longer(semi_join) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = np.repeat(np.arange(batch.num_rows), batch.column("at").value_lengths().to_numpy())
                at, key = (batch.column(c).flatten().to_numpy() for c in ("at", "key"))
                kept = passes(key.view(np.uint64), semi_join.value)
                text, at, key = text[kept], at[kept], key[kept].view(np.uint64)
                here, key = _merge(text, at, key)
                yield _relation(text[here], at[here], key, batch.num_rows)

        return run

    found = staged(docs.select("salt", "text").mapInArrow(pairs, _RELATION), "occurrences")
    for _ in range(longest - 2):
        found = staged(found.mapInArrow(longer(known[-1]), _RELATION), "occurrences")
        known.append(share(_frequent(found.select(F.explode("key").alias("key"), F.lit(1).alias("n")), least_count)))

    def by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, at, of_text, key in _pairs(batch):
                for size, bits in enumerate(known, 2):
                    kept = passes(key, bits.value)
                    at, key = at[kept], key[kept]
                    _, first, n = np.unique(key, return_index=True, return_counts=True)
                    lang = batch.column("lang").take(pa.array(row + of_text[at[first]]))
                    yield pa.RecordBatch.from_arrays([lang, _phrases(words, at[first], size), pa.array(n)], names=["lang", "phrase", "n"])
                    here, key = _merge(of_text[at], at, key)
                    at = at[here]

    counts = docs.mapInArrow(by_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return staged(counts.where(F.col("n") >= least_count), "phrases")


def _words(phrase: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(docs: DataFrame, top: int = 2000, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Words are
    runs without spaces and tabs, within pieces between ``.,;:!?`` and line
    breaks; only A to Z count as their small letters. ``a`` is how often the
    phrase of two to ``longest`` words occurs, ``n`` how many words the language
    has. Cut in two, a phrase scores floor(1000 * a * n / (l * r)) with the
    counts ``l`` and ``r`` of its parts; its weakest cut counts, the first one
    of equals. A phrase that never occurs outside a longer frequent one is left
    out. Equal scores rank by ``a``, then by the phrase's bytes.

    A null language is ``und``, null and empty texts have no words, repeated
    documents count again, texts are read to their end whatever their length,
    and a table without frequent phrases gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = staged(word_counts(docs), "words")
    phrases = frequent_phrases(docs, least_count, longest)
    # a phrase inside a longer one of equal count lies at the start or end of one that is one word longer
    size = F.size(F.split("phrase", " "))
    ends = F.explode(F.array(_words(F.col("phrase"), F.lit(1), size - 1), _words(F.col("phrase"), F.lit(2), size - 1)))
    inside = phrases.where(size > 2).select("lang", "n", ends.alias("phrase")).distinct()
    kept = phrases.join(inside, ["lang", "phrase", "n"], "left_anti")

    counts = staged(phrases.union(words.where(F.col("n") >= least_count).select("lang", "word", "n")), "part-counts")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", _words(F.col("phrase"), F.lit(1), F.col("k"))).withColumn("rest", _words(F.col("phrase"), F.col("k") + 1, F.lit(longest)))
    count_of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    cuts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * exact("n"), exact("l") * exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
