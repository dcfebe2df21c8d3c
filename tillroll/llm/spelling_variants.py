"""Words that differ by one letter, found over signatures of their letters.

One inserted, deleted or replaced letter changes at most two elements of a
word's letter multiset. The multiset is a binary vector with one bit for the
first, second, ... occurrence of each letter, folded into 64 bits, which never
widens a difference. The bits are cut into parts, and each choice of all but two
parts gives one signature: the bits of these parts. Vectors that differ in two
bits at most agree on at least one signature, so an equality join on signatures
meets every pair of variants; the words behind the pairs are then compared.

A word's form is its far more frequent variant, most often the spelling it was
meant to be. Following forms to their end gives the word's root.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import staged

LETTERS = r"A-Za-zÀ-ÿ"
#: More parts give more signatures, each shared by fewer words.
PARTS = 7
#: Words with the same bits travel together, at most this many in one row.
MEMBERS = 32
#: How many times more frequent a form is.
FORM_RATIO = 10

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def signature_masks(parts: int = PARTS) -> list[int]:
    """The bits that each signature keeps, as signed 64-bit numbers."""
    bits = [sum(1 << b for b in range(64) if b * parts // 64 == part) for part in range(parts)]
    kept = (sum(bits) - bits[a] - bits[b] for a, b in combinations(range(parts), 2))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in kept]


def letter_bits(word: Column) -> Column:
    """The letter multiset of a word as 64 bits."""
    letters = F.array_sort(F.split(word, ""))
    # the factors spread letters and their repeats over all parts
    bit = lambda c, i: (5 * F.ascii(c) + 26 * (i - F.array_position(letters, c).cast("int") + 1)) % 64
    bits = F.transform(letters, lambda c, i: F.call_function("shiftleft", F.lit(1).cast("long"), bit(c, i)))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the longest runs of Latin letters in ``text``, A to Z in lower case, and how often they occur."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}+"), F.lit(0))).alias("run"))
    # most runs are written in one way, so case is settled after counting
    cased = runs.groupBy("run").agg(F.count("*").alias("n"))
    words = cased.groupBy(F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """(word, n, near, near_n): every pair of ``words`` one letter apart, in both directions."""
    of_vector = words.withColumn("bits", letter_bits(F.col("word")))
    place = F.row_number().over(Window.partitionBy("bits").orderBy("word"))
    vectors = of_vector.withColumn("share", F.floor((place - 1) / MEMBERS)).groupBy("bits", "share")
    vectors = staged(vectors.agg(F.collect_list(F.struct("word", "n")).alias("words")), "letter-vectors")

    kept = F.array(*(F.col("bits").bitwiseAND(mask) for mask in signature_masks(parts)))
    signed = vectors.select("bits", "share", "words", F.posexplode(kept).alias("signature", "value"))
    other = signed.select("signature", "value", *(F.col(c).alias(f"other_{c}") for c in ("bits", "share", "words")))
    once = F.struct("bits", "share") <= F.struct("other_bits", "other_share")
    # equal vectors agree on every signature and need to meet on one only
    close = (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= 2) & ((F.col("bits") != F.col("other_bits")) | (F.col("signature") == 0))
    met = signed.join(other, ["signature", "value"]).where(once & close)
    pairs = met.select(F.explode("words").alias("a"), "other_words").select("a", F.explode("other_words").alias("b"))
    pairs = pairs.where(F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    return both.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends; each round doubles the steps taken."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if further.where("next is not null").isEmpty():
            return further.select("word", "root")
        reached = further.drop("next")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, parts: int = PARTS) -> DataFrame:
    """One row per word of ``docs``: word, form, root, n, n_near, form_n.

    Words are the longest runs of letters up to U+00FF in ``text``, of at least
    ``least_letters`` letters and ``least_count`` occurrences in all texts; only
    A to Z count as their small letters. ``n_near`` is how many words differ
    from it by one inserted, deleted or replaced letter. ``form`` is the most
    frequent of them (ties go to the first in code-point order) if it occurs at
    least ``FORM_RATIO`` times as often, else null; ``root`` is the word itself
    if it has no form. Null and empty texts have no words, repeated documents
    count again, texts are read to their end whatever their length, and a table
    without words gives no rows. Other columns are ignored.
    """
    words = staged(word_counts(docs, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, parts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= FORM_RATIO * F.col("n")
    form, form_n = F.when(frequent, F.col("best.near")), F.when(frequent, -F.col("best.less"))
    near = staged(near.select("word", "n_near", form.alias("form"), form_n.alias("form_n")), "near-counts")
    roots = last_forms(near.where("form is not null"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
