"""Collocations: phrases whose parts occur together far more often than chance.

A phrase can only be frequent if all its parts are.  So three passes over the
corpus count short codes of words, pairs and triples, each only where the
shorter parts are frequent.  That gives a filter per size, and a fourth pass
counts the phrases that pass them, by their own text.  All results come from
this exact count; the filters only spare phrases that can't be frequent.

In the last pass a task counts in a :class:`PhraseTrie`, whose subtrees leave
as sorted runs.  The runs are stored, dealt out by ranges of phrases (so each
partition holds whole prefixes, and a common prefix is split between several)
and merged there.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmstat.llm.membership import may_belong, membership_filter
from firmstat.llm.words import ODD, hash_words, mixed
from firmstat.session import stored

LONGEST = 5
FEWEST = 100
TOP = 2000
UNKNOWN = "und"

# Phrases of up to this many words have a filter; few longer ones pass these and are rare.
FILTERED = 3
# A container with more phrases than this is split by its next word.
BURST = 4096
# Longer phrases that a task holds, and adds between two looks at how many it holds.
HELD = 1 << 20
# Codes that a task counts at once.
HELD_CODES = 1 << 23
# Bytes of text read at a time; more only if a single piece is longer.
BLOCK = 1 << 21
# Phrases that are handed on together, at least.
RUN = 1 << 16

# A-Z to lower case, tabs to spaces, and everything that ends a piece of text to a line feed.
_READ = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)
_RUNS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class PhraseTrie:
    """Phrase counts in hash containers below a shallow trie of word ids.

    Single words are counted at the root.  For longer phrases the first word's
    id leads to a container keyed by the words that follow; one that outgrows
    ``BURST`` is split into a container per second word.
    """

    def __init__(self) -> None:
        self.root: Counter[bytes] = Counter()
        self.ids: dict[bytes, int] = {}
        self.containers: list[dict] = []
        self.split: set[int] = set()

    def add(self, words: list[bytes], longest: int) -> None:
        """Count all phrases of two to ``longest`` successive words."""
        ids, containers, split = self.ids, self.containers, self.split
        for i in range(len(words) - 1):
            first = ids.get(words[i])
            if first is None:
                first = ids[words[i]] = len(containers)
                containers.append({})
            found = containers[first]
            rest = words[i + 1]
            if first in split:
                found, rest = found.setdefault(rest, {}), b""
            found[rest] = found.get(rest, 0) + 1
            for word in words[i + 2 : i + longest]:
                rest = rest + b" " + word if rest else word
                found[rest] = found.get(rest, 0) + 1
            if len(found) > BURST and first not in split:
                self.burst(first)

    def burst(self, first: int) -> None:
        by_second: dict[bytes, dict[bytes, int]] = {}
        for rest, n in self.containers[first].items():
            second, _, left = rest.partition(b" ")
            by_second.setdefault(second, {})[left] = n
        self.containers[first] = by_second
        self.split.add(first)

    def phrases(self, word: bytes, first: int) -> list[tuple[bytes, int]]:
        """All phrases that begin with one word, in order."""
        found = self.containers[first]
        if first in self.split:
            found = {second + b" " + rest if rest else second: n for second, c in found.items() for rest, n in c.items()}
        return sorted((word + b" " + rest, n) for rest, n in found.items())

    def spill(self, held: int) -> Iterator[list[tuple[bytes, int]]]:
        """Hand on the largest subtrees as sorted runs until at most ``held`` longer phrases are left."""
        run: list[tuple[bytes, int]] = []
        size = lambda first: sum(map(len, self.containers[first].values())) if first in self.split else len(self.containers[first])
        sizes = {word: size(first) for word, first in self.ids.items()}
        total = sum(sizes.values())
        left = PhraseTrie()
        for word in sorted(sizes, key=sizes.__getitem__, reverse=True):
            first = self.ids[word]
            if total > held:
                total -= sizes[word]
                run += self.phrases(word, first)
                if len(run) > RUN:
                    yield run
                    run = []
            else:
                if first in self.split:
                    left.split.add(len(left.containers))
                left.ids[word] = len(left.containers)
                left.containers.append(self.containers[first])
        if run:
            yield run
        self.ids, self.containers, self.split = left.ids, left.containers, left.split


@dataclass
class Block:
    """The words of a stretch of text: where they start and end, their codes, and which begin a piece."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    begins: np.ndarray

    def phrase_codes(self, size: int) -> np.ndarray:
        """Codes of the phrases of ``size`` words that begin at each word; those across two pieces stand for nothing."""
        codes = self.codes[: max(0, len(self.codes) - size + 1)]
        for k in range(1, size):
            codes = mixed(codes * ODD + self.codes[k : k + len(codes)])
        return (codes >> np.uint64(32)).astype(np.uint32)

    def passing(self, filters: list[bytes]) -> list[np.ndarray]:
        """Which words begin a phrase of one word, of two and so on that may be frequent.

        Up to the size of the last filter, a phrase and all its parts pass
        theirs; the last array tells where all parts of a phrase one word longer do.
        """
        found = [np.ones(len(self.starts), bool)]
        for size, bits in enumerate(filters, 1):
            known = found[-1]
            known[known] = may_belong(np.frombuffer(bits, np.uint8), self.phrase_codes(size)[known])
            longer = known[:-1] & known[1:]
            found.append(longer & ~self.begins[1:] if size == 1 else longer)
        return found


def read_block(text: bytes, lang: str) -> Block:
    """Find the words of a text that went through ``_READ``.  Equal words of one language have equal codes."""
    data = np.frombuffer(text, np.uint8)
    inside = (data != 32) & (data != 10)
    change = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    pieces = np.cumsum(data == 10)[starts] if len(starts) else starts
    codes = mixed(hash_words(data, inside, starts) ^ np.uint64(zlib.crc32(lang.encode())))
    return Block(text, starts, ends, codes, np.diff(pieces, prepend=-1) != 0)


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Block]]:
    """All texts of a batch by language, in blocks that end where a piece ends."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.large_binary())
        text = b"\n".join(texts.to_pylist()).translate(_READ)
        start = 0
        while start < len(text):
            end = text.rfind(b"\n", start, start + BLOCK) if start + BLOCK < len(text) else len(text)
            if end <= start:
                end = text.find(b"\n", start + BLOCK)
                end = len(text) if end < 0 else end
            yield lang, read_block(text[start:end], lang)
            start = end + 1


def frequent_codes(docs: DataFrame, fewest: int, filters: list[bytes]) -> bytes:
    """A filter of the codes that occur ``fewest`` times, of phrases one word longer than those of the last of ``filters``."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({"code": codes.view(np.int32), "n": n})

        for batch in batches:
            for _, block in blocks(batch):
                held.append(block.phrase_codes(len(shared.value) + 1)[block.passing(shared.value)[-1]])
                if sum(map(len, held)) > HELD_CODES:
                    yield counted()
        if held:
            yield counted()

    found = docs.select("lang", "text").mapInArrow(count, "code int, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    return membership_filter(found.where(F.col("n") >= fewest))


def count_phrases(docs: DataFrame, longest: int, filters: list[bytes]) -> DataFrame:
    """Occurrences of the phrases of up to ``longest`` words whose parts pass the filters of words, pairs and so on.

    ``docs`` has lang and text, both filled.  Returns lang, phrase, n; the
    empty phrase stands for all words of the language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        totals: Counter[str] = Counter()
        added = 0

        def spilled(held: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                singles = sorted(filter(None, trie.root))
                passed = read_block(b" ".join(singles), lang).passing(shared.value[:1])[0].tolist()
                singles = [(w, trie.root[w]) for w, passes in zip(singles, passed) if passes]
                # Frequent words stay while there is room; rare ones were only passing through.
                keep = len(singles) <= held // 8
                trie.root = Counter(dict(singles)) if keep else Counter()
                runs = [] if keep and held else [singles]
                for run in chain(runs, trie.spill(held // len(tries))):
                    phrases = pa.array([phrase for phrase, _ in run], pa.binary()).cast(pa.string())
                    yield pa.record_batch([pa.array([lang] * len(run), pa.string()), phrases, pa.array([n for _, n in run], pa.int64())], _RUNS)

        for batch in batches:
            for lang, block in blocks(batch):
                trie = tries.setdefault(lang, PhraseTrie())
                totals[lang] += len(block.starts)
                trie.root.update(block.text.replace(b"\n", b" ").split(b" "))
                if longest > 1 and len(block.starts) > 1:
                    # Two successive pairs belong to one stretch if they make a triple that may be frequent.
                    _, pairs, triples, *_ = block.passing(shared.value)
                    firsts = np.flatnonzero(pairs & ~np.concatenate(([False], triples)))
                    lasts = np.flatnonzero(pairs & ~np.concatenate((triples, [False]))) + 1
                    for start, end in zip(block.starts[firsts].tolist(), block.ends[lasts].tolist()):
                        trie.add(block.text[start:end].split(), longest)
                    added += int(pairs.sum() + triples.sum() * (longest - 2))
                if added > HELD or len(trie.root) > HELD // 4:
                    added = 0
                    yield from spilled(HELD)
        yield from spilled(0)
        yield pa.record_batch([pa.array(totals, pa.string()), pa.array([""] * len(totals)), pa.array(totals.values(), pa.int64())], _RUNS)

    runs = stored(docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n bigint"), "phrase-runs")
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, fewest: int = FEWEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``fewest`` occurrences, and each language's number of words.

    The first table has lang, phrase, size (its words) and n; the second lang and total.
    """
    filters: list[bytes] = []
    while len(filters) < min(longest, FILTERED):
        filters.append(frequent_codes(docs, fewest, filters))
    counted = count_phrases(docs, longest, filters)
    counted = stored(counted.where((F.col("n") >= fewest) | (F.col("phrase") == "")), "phrases")
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return counted.where("phrase != ''").withColumn("size", F.size(F.split("phrase", " "))), totals


def _part(phrase: str, start: F.Column | int, length: F.Column | int) -> F.Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    longest: int = LONGEST,
    fewest: int = FEWEST,
    top: int = TOP,
) -> DataFrame:
    """Each language's strongest collocations of 2 to ``longest`` words, best first.

    Cut in two after any of its words, a phrase that occurs a times, with
    parts that occur l and r times among n words, scores 1000*a*n / (l*r),
    rounded down; the lowest cut counts.  A phrase that only occurs within one
    and the same longer phrase is left out.  A missing text counts as empty, a
    missing language as ``und``; repeated rows count each time, and other
    columns don't matter.  An empty table gives no rows.

    Returns lang, rank, phrase, a, l, r, n, score.
    """
    docs = docs.select(
        F.coalesce(F.col(f"`{lang_column}`"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"),
    )
    phrases, totals = frequent_phrases(docs, longest, fewest)
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")

    # A phrase within a longer one that occurs as often occurs nowhere else.
    places = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> struct(i, s))))")
    inner = candidates.where("size > 2").withColumn("place", F.explode(places))
    inner = inner.select("lang", _part("phrase", F.col("place.i"), F.col("place.s")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = candidates.join(inner, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _part("phrase", F.lit(1), F.col("k"))).withColumn("right", _part("phrase", F.col("k") + 1, F.col("size")))
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    cuts = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
    cuts = cuts.join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang")
    # Whole-number arithmetic in 38 digits.
    exact = F.expr("(cast(a as decimal(19,0)) * cast(n as decimal(16,0)) * 1000bd) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(exact.alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents table."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
