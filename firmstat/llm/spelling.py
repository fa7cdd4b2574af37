"""Spelling variants: words of a corpus that are one edit away from a far more frequent word.

Comparing all words with all others is out of the question, so candidates come
from reduced words: every letter is hashed to one of a few symbols.  For each
word the reduced words one edit away are generated, which are few because the
alphabet is small, and joined with the reduced vocabulary.  Two words one edit
apart always meet this way; pairs that only look alike when reduced are thrown
out by comparing the words themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.session import stored

# Letters of Latin-script words.
LETTER = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10

# A letter's symbol is its code point modulo this; the common letters of European languages spread evenly.
SYMBOLS = 8
# A reduced word is named by a polynomial of its symbols, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))

HELD_WORDS = 1 << 19
# Letters of words reduced at a time.
CELLS = 1 << 18

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Occurrences of every word of ``min_length`` letters and more: word, n.  ``docs`` has the column text."""
    words = re.compile(f"{LETTER}{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                if text.is_valid:
                    found.update(words.findall(text.as_py().translate(_LOWER).decode()))
                if len(found) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length together: their places, symbols, the symbols' terms and the powers of the base."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        powers = np.full(length, BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        for part in np.array_split(places, len(places) * int(length) // CELLS + 1):
            symbols = (letters[starts[part][:, None] + np.arange(length)] % SYMBOLS).astype(np.uint64)
            yield part, symbols, (symbols + np.uint64(1)) * powers, powers


def _own_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of each word's own reduced word: code, id."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        for part, _, terms, _ in _reduced(batch["word"]):
            yield pa.RecordBatch.from_pydict({"code": terms.sum(axis=1).view(np.int64), "id": ids[part]})


def _near_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of the reduced words that each word is to meet: code, id.

    These are its own, those with one symbol left out, and those with one
    symbol replaced by a higher one.  The other edits are the same ones seen
    from the other word.
    """
    for batch in batches:
        ids = batch["id"].to_numpy()
        for part, symbols, terms, powers in _reduced(batch["word"]):
            own = terms.sum(axis=1)
            through = np.cumsum(terms, axis=1)
            shorter = through - terms + (own[:, None] - through) * INVERSE
            # Leaving out any of several equal symbols in a row gives the same word.
            first = np.ones(symbols.shape, bool)
            first[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
            codes, owners = [own, shorter[first]], [ids[part], ids[part][np.nonzero(first)[0]]]
            for step in range(1, SYMBOLS):
                rows, at = np.nonzero(symbols + np.uint64(step) < SYMBOLS)
                codes.append(own[rows] + np.uint64(step) * powers[at])
                owners.append(ids[part][rows])
            for code, owner in zip(codes, owners):
                yield pa.RecordBatch.from_pydict({"code": code.view(np.int64), "id": owner})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: word, n, near, near_n.

    ``vocabulary`` has word, n and a unique id.  One edit inserts, deletes or
    replaces one code point.
    """
    codes = "code bigint, id bigint"
    own = vocabulary.select("word", "id").mapInArrow(_own_codes, codes).withColumnRenamed("id", "other")
    met = vocabulary.select("word", "id").mapInArrow(_near_codes, codes).join(own, "code").where("id != other")
    pairs = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    a = vocabulary.select(F.col("id").alias("a"), F.struct("word", "n").alias("x"))
    b = vocabulary.select(F.col("id").alias("b"), F.struct("word", "n").alias("y"))
    pairs = pairs.join(a, "a").join(b, "b").where(F.levenshtein("x.word", "y.word", 1) == 1)
    ways = F.array(F.struct(F.col("x"), F.col("y")), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))
    return pairs.select(F.explode(ways).alias("way")).selectExpr("way.x.*", "way.y.word near", "way.y.n near_n")


def _with_roots(words: DataFrame) -> DataFrame:
    """Add the word at the end of each word's chain of forms.

    Each form is at least ``RATIO`` times as frequent as the word before it, so
    chains are short; every step doubles the distance covered.
    """
    steps = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer, "forms")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    docs: DataFrame,
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: int = RATIO,
) -> DataFrame:
    """Every repeated word of the texts with the frequent word that it is likely a variant of.

    Words are runs of Latin letters with A-Z in lower case, ``min_length``
    letters and ``min_count`` occurrences at least.  A word's form is its most
    frequent neighbour one edit away (of equals, the first in code-point
    order), if that occurs at least ``ratio`` times as often (``ratio`` above
    1); its root is where the chain of forms ends, the word itself if it has
    none.  Missing and empty texts hold no words, repeated rows count each
    time, other columns don't matter, and an empty table gives no rows.

    Returns word, form, root, n, n_near (words one edit away), form_n.
    """
    counted = count_words(docs.select(F.col(f"`{text_column}`").alias("text")), min_length)
    vocabulary = counted.where(F.col("n") >= min_count).withColumn("id", F.monotonically_increasing_id())
    vocabulary = stored(vocabulary, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    words = vocabulary.drop("id").join(near, "word", "left")
    frequent = -F.col("best.less") >= F.col("n") * ratio
    words = words.select(
        "word",
        F.when(frequent, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(stored(words, "words")).select("word", "form", "root", "n", "n_near", "form_n")
