"""Language identification with interpolated Kneser-Ney character models, one per language.

All labelled texts are counted in sequences of four characters, on the
executors.  The models built from the counts are sorted arrays of sequence
codes with one log-probability per language beside each.  A text belongs to
the language whose model needs the fewest bits per character for it; if even
that one needs more than nearly all known texts of the language do, the text
is rejected as written in none of them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.session import stored

UNDETERMINED = "und"
ORDER = 4

# Size of the models together.  It decides how rare a sequence must be, relative to the texts of its
# language, to be left to the shorter sequences; within it every counted sequence is kept.
MODEL_BYTES = 48 << 20
# One in this many labelled documents measures how well texts fit instead of being counted.
MEASURED_ONE_IN = 20
# Share of the measured texts of a language that must not be rejected.
ACCEPTED = 0.999

# Characters handled at a time.
STRETCH = 1 << 20
# Code points from here on take one of 4,096 places in the private-use area of the 16-bit codes.
_WIDE = 1 << 16
_folded: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """16-bit code of each code point: letters in lower case, everything else a space."""
    if not _folded:
        table = np.full(0x110000, 32, np.uint16)
        for code in range(0x33480):
            letter = chr(code)
            if letter.isalpha():
                lower = ord(letter.lower()[0])
                table[code] = lower if lower < _WIDE else 0xE000 + lower % 4096
        _folded.append(table)
    return _folded[0]


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all sequences of four characters, each text's first place among them, and its letters.

    A code holds four 16-bit characters.  Every text begins after three zeros,
    so each of its characters ends one sequence; runs of other characters than
    letters count as one space.
    """
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _fold_table()[letters]
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    space = letters == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[starts[starts < len(letters)]] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    n_letters = np.concatenate(([0], np.cumsum(~space)))
    padded = np.zeros(kept[-1] + 3 * len(texts), np.uint64)
    owner = np.repeat(np.arange(len(texts)), kept[ends] - kept[starts])
    places = np.arange(kept[-1]) + 3 * (owner + 1)
    padded[places] = letters[keep]
    codes = padded[places]
    for back in range(1, ORDER):
        codes = codes | padded[places - back] << np.uint64(16 * back)
    return codes, kept[starts], n_letters[ends] - n_letters[starts]


def _text_groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Successive texts together, up to ``STRETCH`` characters or one text, and the place of the first."""
    group: list[str] = []
    size = first = 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if group and size + len(text) > STRETCH:
            yield first, group
            group, size, first = [], 0, i
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def count_sequences(docs: DataFrame) -> DataFrame:
    """How often each sequence of four characters occurs per language: lang, code, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for _, texts in _text_groups(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    codes, n = np.unique(sequences(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "code": codes.view(np.int64), "n": n})

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, code bigint, n bigint")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModels:
    """Log-probabilities (base 2) of all languages for sequences of one to four characters.

    ``codes[k]`` are the sorted codes of the sequences of k + 1 characters
    seen in any language and ``bits[k]`` their last character's
    log-probabilities, one column per language; ``contexts[k]`` and
    ``shares[k]`` say what a context of k characters leaves to the shorter
    sequences when the next character is new.
    """

    langs: list[str]
    codes: list[np.ndarray] = field(default_factory=list)
    bits: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    shares: list[np.ndarray] = field(default_factory=list)
    floor: float = -17.0
    limits: np.ndarray | None = None  # mean bits and rejection limit per language

    def log_probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per sequence, one column per language."""
        if not order:
            return np.full((len(codes), len(self.langs)), self.floor, np.float32)
        found, place = _look_up(self.codes[order - 1], codes)
        out = self.bits[order - 1][place]
        new = np.flatnonzero(~found)
        if len(new):
            shorter = self.log_probabilities(codes[new] & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            known, place = _look_up(self.contexts[order - 1], codes[new] >> np.uint64(16))
            out[new] = shorter + np.where(known[:, None], self.shares[order - 1][place], 0)
        return out


def _look_up(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return table[place] == codes, place


def build_models(langs: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from counted sequences of four characters; the three arrays run side by side.

    Sequences of four count as often as they occur, shorter ones by the number
    of different characters seen before them.  Each count is discounted, and
    what the discounts free in a context is shared out by the next shorter
    sequences.
    """
    names, lang = np.unique(langs, return_inverse=True)
    models = LanguageModels(names.tolist())
    levels = [(lang, codes, counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        lang, code, _ = levels[0]
        ends = np.stack([lang.astype(np.uint64), code & np.uint64((1 << 16 * order) - 1)], axis=1)
        kinds, n = np.unique(ends, axis=0, return_counts=True)
        levels.insert(0, (kinds[:, 0].astype(np.int64), kinds[:, 1], n.astype(np.float64)))
    models.floor = -float(np.log2(len(np.unique(levels[0][1])) + 1))
    for order, (lang, code, n) in enumerate(levels, 1):
        context, table = code >> np.uint64(16), np.unique(code)
        contexts = np.unique(context)
        at, under = np.searchsorted(table, code), np.searchsorted(contexts, context)
        shape = len(contexts), len(names)
        total, kinds = np.zeros(shape), np.zeros(shape)
        np.add.at(total, (under, lang), n)
        once = np.bincount(lang, n == 1, len(names))
        twice = np.bincount(lang, n == 2, len(names))
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        np.add.at(kinds, (under, lang), 1)
        # A context that a language never showed leaves everything to the shorter sequences.
        share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        shorter = models.log_probabilities(table & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        chance = np.exp2(shorter.astype(np.float64)) * share[np.searchsorted(contexts, table >> np.uint64(16))]
        np.add.at(chance, (at, lang), (n - discount[lang]) / total[under, lang])
        models.codes.append(table)
        models.bits.append(np.log2(chance).astype(np.float32))
        models.contexts.append(contexts)
        models.shares.append(np.log2(share).astype(np.float32))
    return models


def fits(texts: pa.Array, models: LanguageModels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits per character that each language needs for each text, the texts' characters and their letters."""
    bits = np.zeros((len(texts), len(models.langs)))
    lengths, letters = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    step = max(1, STRETCH * 4 // len(models.langs))
    for first, group in _text_groups(texts):
        codes, starts, n_letters = sequences(group)
        here = slice(first, first + len(group))
        letters[here] = n_letters
        lengths[here] = np.diff(np.append(starts, len(codes)))
        owner = np.repeat(np.arange(first, first + len(group)), lengths[here])
        for start in range(0, len(codes), step):
            found = models.log_probabilities(codes[start : start + step])
            owners = owner[start : start + step]
            changes = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            bits[owners[changes]] -= np.add.reduceat(found, changes, axis=0, dtype=np.float64)
    return bits / np.maximum(lengths, 1)[:, None], lengths, letters


def _spread(lengths: np.ndarray) -> np.ndarray:
    """How narrowly texts of these lengths keep to their language's mean: short ones vary more."""
    return np.sqrt(np.clip(lengths, 1, 400))


def _measure(docs: DataFrame, built: bytes) -> dict[str, tuple[float, float]]:
    """Per language, the mean bits per character of its texts and how far above it all but the odd ones stay."""
    shared = docs.sparkSession.sparkContext.broadcast(built)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: LanguageModels = pickle.loads(shared.value)
        column = {lang: i for i, lang in enumerate(models.langs)}
        for batch in batches:
            batch = batch.filter(pc.is_in(batch["lang"], pa.array(models.langs, pa.string())))
            bits, lengths, letters = fits(batch["text"], models)
            own = bits[np.arange(len(bits)), [column[lang] for lang in batch["lang"].to_pylist()]] if len(bits) else np.zeros(0)
            found = pa.RecordBatch.from_pydict({"lang": batch["lang"], "bits": own, "spread": _spread(lengths)})
            yield found.filter(pa.array(letters > 0))

    texts = stored(docs.select("lang", "text").mapInArrow(measure, "lang string, bits double, spread double"), "measured")
    means = texts.groupBy("lang").agg(F.mean("bits").alias("mean"))
    above = (F.col("bits") - F.col("mean")) * F.col("spread")
    # A few texts say little about the odd ones of their language, so they give a wider limit.
    limit = F.percentile_approx(above, ACCEPTED, 10000) * (1 + F.lit(10) / F.count(F.lit(1)))
    limits = texts.join(F.broadcast(means), "lang").groupBy("lang", "mean").agg(limit.alias("limit"))
    return {r["lang"]: (r["mean"], r["limit"]) for r in limits.collect()}


def train_languages(docs: DataFrame) -> bytes:
    """Models of every language among documents (doc_id, text, lang), ready for :func:`language`.

    Every document with a language is used: one in ``MEASURED_ONE_IN`` to see
    how well texts fit their language, all others are counted.  Should the
    models outgrow ``MODEL_BYTES``, the sequences that are rarest within their
    language are left to the shorter sequences, by one limit for all its texts.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    measured = F.pmod(F.xxhash64("doc_id", F.lit("measured")), F.lit(MEASURED_ONE_IN)) == 0
    counted = stored(count_sequences(known.where(~measured)), "sequences")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    n_langs = max(totals.count(), 1)
    room = MODEL_BYTES // (8 + 4 * n_langs)
    frequent = counted.join(F.broadcast(totals), "lang").where(F.col("n") * F.lit(room) >= F.col("total") * F.lit(n_langs))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            lang, code, n = (pa.Table.from_batches(rows)[name].to_numpy() for name in ("lang", "code", "n"))
            yield pa.RecordBatch.from_pydict({"models": [pickle.dumps(build_models(lang, code.view(np.uint64), n))]})

    # ``room`` bounds the rows of this one task.
    one = frequent.select("lang", "code", "n").repartition(1).sortWithinPartitions("lang", "code")
    built = one.mapInArrow(build, "models binary").first()
    if not built:
        return pickle.dumps(LanguageModels([]))
    models: LanguageModels = pickle.loads(built["models"])
    found = _measure(known.where(measured), bytes(built["models"]))
    models.limits = np.array([found.get(lang, (0.0, np.inf)) for lang in models.langs])
    return pickle.dumps(models)


def language(spark: SparkSession, models: bytes, text: Column) -> Column:
    """The language of each text, as a struct of lang, score, bits and accepted.

    ``lang`` is the language whose model needs the fewest ``bits`` per
    character, ``score`` (0 to 1) how clearly it beats the others, and
    ``accepted`` says whether the text fits it as well as known texts do.  A
    missing text, or one without letters, is ``und`` with score 0, as is every
    text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double, bits double, accepted boolean")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models: LanguageModels = pickle.loads(shared.value)
        names = np.array([*models.langs, UNDETERMINED], object)
        for texts in columns:
            best, n = np.full(len(texts), len(models.langs)), np.arange(len(texts))
            score, least, accepted = np.zeros(len(texts)), np.full(len(texts), np.nan), np.zeros(len(texts), bool)
            if models.langs:
                bits, lengths, letters = fits(texts, models)
                best = np.where(letters > 0, bits.argmin(axis=1), best)
                some = np.flatnonzero(letters)
                bits, won, spread = bits[some], best[some], _spread(lengths[some])
                least[some] = bits[np.arange(len(some)), won]
                score[some] = 1 / np.exp2((least[some, None] - bits) * spread[:, None]).sum(axis=1)
                mean, limit = models.limits[won].T
                accepted[some] = (least[some] - mean) * spread <= limit
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score), pa.array(least, from_pandas=True), pa.array(accepted)],
                ["lang", "score", "bits", "accepted"],
            )

    return identify(text)


def with_language(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``language`` (see :func:`language`), learned from ``labelled`` (doc_id, text, lang).

    Rows, repeated ones included, and other columns stay as they are; a column
    called ``language`` is replaced.
    """
    models = train_languages(labelled)
    return docs.withColumn("language", language(docs.sparkSession, models, F.col(f"`{text_column}`")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those whose id's CRC-32 isn't divisible by five."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = with_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.bits").alias("bits"),
        F.col("language.accepted").alias("accepted"),
    )
