"""Toxicity scores from a small recurrent network over characters and words.

A word enters the network as a few numbers: how much more often the word
itself, and the character sequences in it, occur in toxic than in other
training texts.  Two gated recurrent layers read each window of ``WINDOW``
words in both directions, attention pools their states, and a linear layer
gives the window's score.  Windows overlap by half and cover the whole text; a
document scores as high as its highest window.

Training is plain numpy in one task, on a sample of labelled documents whose
size ``SAMPLE`` bounds.  Only whole documents carry labels, so each round first
finds the window of each document that scores highest and then fits those.
Word statistics for one part of the sample come from the other parts, so that
the network learns how far to trust them.

Null and empty texts are scored as a window without words; texts of any length
are scored whole; repeated rows get equal scores.  If a label has no training
rows, no text is called toxic.  Only the text enters a score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmstat.llm.words import find_words, hash_words

# Labelled documents used at most: toxic ones, others.
SAMPLE = (2500, 5000)
HALF = 16
WINDOW = 2 * HALF
BUCKETS = 1 << 18
UNITS = 8
FEATURES = 4
ROUNDS = 5
FOLDS = 5
HELD_OUT_OF = 5
# Windows scored as one numpy batch.
BATCH = 2048


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % HELD_OUT_OF == 0


class Reader:
    """A text's words and character sequences as bucket numbers."""

    def __init__(self, text: str | None):
        data = np.frombuffer((text or "").lower().encode(), np.uint8)
        inside, self.starts = find_words(data)
        self.words = (hash_words(data, inside, self.starts) >> np.uint64(46)).astype(np.int32)
        letters = np.concatenate(([0], np.where(inside, data, 0), [0, 0])).astype(np.uint32)
        grams = letters[:-3] * np.uint32(0x9E3779B1) ^ letters[1:-2] * np.uint32(0x85EBCA77)
        grams = (grams ^ letters[2:-1] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) ^ letters[3:] * np.uint32(0x165667B1)
        self.grams = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int32)


def read_features(text: Reader, tables: np.ndarray) -> np.ndarray:
    """Per word: 1, the word's weight, its highest and its mean character weight."""
    out = np.ones((len(text.words), FEATURES), np.float32)
    if len(out):
        out[:, 1] = tables[0][text.words]
        grams = tables[1][text.grams]
        out[:, 2] = np.maximum.reduceat(grams, text.starts)
        out[:, 3] = np.add.reduceat(grams, text.starts) / np.diff(np.append(text.starts, len(grams)))
    return out


def weigh(texts: list[Reader], toxic: np.ndarray) -> np.ndarray:
    """Log ratio of toxic to other documents for each word and character bucket."""
    counts = np.zeros((2, 2, BUCKETS), np.float32)
    for text, label in zip(texts, toxic):
        counts[0, int(label), np.unique(text.words)] += 1
        counts[1, int(label), np.unique(text.grams)] += 1
    per_label = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())], np.float32)
    rates = counts * (per_label.min() / per_label)[None, :, None]
    return np.log((rates[:, 1] + 1) / (rates[:, 0] + 1))


def windows(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of several texts, filled up with zeros, and each text's first window."""
    halves = np.array([max(2, -(-len(f) // HALF)) for f in features])
    ends = np.cumsum(halves)
    blocks = np.zeros((int(ends[-1]) * HALF, FEATURES), np.float32)
    for f, start in zip(features, ends - halves):
        blocks[start * HALF : start * HALF + len(f)] = f
    blocks = blocks.reshape(-1, HALF, FEATURES)
    firsts = np.setdiff1d(np.arange(ends[-1]), ends - 1, assume_unique=True)
    return np.concatenate([blocks[firsts], blocks[firsts + 1]], axis=1), ends - halves - np.arange(len(features))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent layer, attention pooling and a linear output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {
            "input": small(2, FEATURES, 3 * UNITS),
            "state": small(2, UNITS, 3 * UNITS),
            "bias": np.zeros((2, 1, 3 * UNITS), np.float32),
            "attention": small(2, UNITS, 1),
            "output": small(2, UNITS, 1),
            "shift": np.full(1, -1, np.float32),
        }

    def forward(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores of windows x (window, word, feature) before the logistic function."""
        w = self.weights
        steps = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3)  # word, direction, window, feature
        state = np.zeros((2, len(x), UNITS), np.float32)
        states = np.empty((len(steps), *state.shape), np.float32)
        for t, step in enumerate(steps):
            entered = step @ w["input"] + w["bias"]
            kept = state @ w["state"]
            gates = _sigmoid(entered[..., : 2 * UNITS] + kept[..., : 2 * UNITS])
            keep, reset = gates[..., :UNITS], gates[..., UNITS:]
            new = np.tanh(entered[..., 2 * UNITS :] + reset * kept[..., 2 * UNITS :])
            if trace is not None:
                trace.append((step, state, keep, reset, new, kept[..., 2 * UNITS :]))
            state = states[t] = new + keep * (state - new)
        states[:, 1] = states[::-1, 1].copy()  # both directions in text order
        focus = (states @ w["attention"]).sum(axis=1)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = (states * focus[:, None]).sum(axis=0)
        if trace is not None:
            trace.append((states, focus, pooled))
        return (pooled @ w["output"]).sum(axis=0)[:, 0] + w["shift"]

    def gradients(self, x: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        w, trace = self.weights, []
        error = ((_sigmoid(self.forward(x, trace)) - toxic) / len(x)).astype(np.float32)
        states, focus, pooled = trace.pop()
        out = {name: np.zeros_like(value) for name, value in w.items()}
        out["shift"][:] = error.sum()
        out["output"] = np.einsum("dnu,n->du", pooled, error)[..., None]
        to_pooled = error[None, :, None] * w["output"].transpose(0, 2, 1)
        to_focus = (states * to_pooled).sum(axis=(1, 3))
        to_focus = focus[..., 0] * (to_focus - (focus[..., 0] * to_focus).sum(axis=0))
        out["attention"] = np.einsum("tdnu,tn->du", states, to_focus)[..., None]
        to_states = focus[:, None] * to_pooled + to_focus[:, None, :, None] * w["attention"].transpose(0, 2, 1)
        to_states[:, 1] = to_states[::-1, 1].copy()
        carried = np.zeros_like(to_states[0])
        for (step, state, keep, reset, new, kept_new), direct in zip(reversed(trace), to_states[::-1]):
            change = carried + direct
            to_new = change * (1 - keep) * (1 - new * new)
            to_keep = change * (state - new) * keep * (1 - keep)
            to_reset = to_new * kept_new * reset * (1 - reset)
            entered = np.concatenate([to_keep, to_reset, to_new], axis=2)
            kept = np.concatenate([to_keep, to_reset, to_new * reset], axis=2)
            out["input"] += step.transpose(0, 2, 1) @ entered
            out["bias"] += entered.sum(axis=1, keepdims=True)
            out["state"] += state.transpose(0, 2, 1) @ kept
            carried = change * keep + kept @ w["state"].transpose(0, 2, 1)
        return out

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(x[i : i + BATCH]) for i in range(0, len(x), BATCH)])


def train(texts: list[Reader], toxic: np.ndarray, seed: int = 7) -> tuple[np.ndarray, Network]:
    """Fit the word weights and the network to labelled texts."""
    network, draw = Network(seed), np.random.default_rng(seed)
    if not toxic.any() or toxic.all():
        network.weights["output"][:] = 0
        network.weights["shift"][:] = -10
        return np.zeros((2, BUCKETS), np.float32), network
    fold = draw.permutation(len(texts)) % FOLDS
    tables = [weigh([t for t, f in zip(texts, fold) if f != side], toxic[fold != side]) for side in range(FOLDS)]
    x, starts = windows([read_features(text, tables[side]) for text, side in zip(texts, fold)])
    ends = np.append(starts[1:], len(x))
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in network.weights.items()}
    score, done = x[..., 1:3].max(axis=1).sum(axis=1), 0
    for round_ in range(ROUNDS):
        if round_:
            score = network.scores(x)
        best = np.array([start + score[start:end].argmax() for start, end in zip(starts, ends)])
        for _ in range(max(4, 400 * 256 // (ROUNDS * len(texts)) + 1)):
            order = draw.permutation(len(texts))
            for rows in np.array_split(order, max(1, len(order) // 256)):
                done += 1
                for name, g in network.gradients(x[best[rows]], toxic[rows]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    step = mean / (1 - 0.9**done) / (np.sqrt(square / (1 - 0.99**done)) + 1e-8)
                    network.weights[name] -= 0.01 * step
    return weigh(texts, toxic), network


def train_toxicity(docs: DataFrame, labels: DataFrame) -> bytes:
    """A trained model from documents (doc_id, text) and labels (doc_id, toxic), ready for :func:`toxicity`."""
    known = labels.where("toxic in (0, 1)").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == label).orderBy(*order).limit(SAMPLE[1 - label]) for label in (0, 1)]
    # The chosen ids are bounded by SAMPLE.
    rows = docs.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("doc_id", "text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += [Reader(text.as_py()) for text in batch["text"]]
            toxic += batch["toxic"].to_pylist()
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(texts, np.array(toxic, bool)))]})

    ordered = rows.repartition(1).sortWithinPartitions("doc_id")
    found = ordered.mapInArrow(fit, "model binary").first()
    return bytes(found["model"]) if found else pickle.dumps(train([], np.zeros(0, bool)))


def toxicity(spark: SparkSession, model: bytes, text: Column) -> Column:
    """Score of each text from 0 to 1; 0.5 and more means toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, network = pickle.loads(shared.value)
        for batch in texts:
            scores: list[np.ndarray] = []
            waiting: list[np.ndarray] = []
            words = 0
            for i, text in enumerate(batch, 1):
                waiting.append(read_features(Reader(text.as_py()), tables))
                words += len(waiting[-1])
                if words >= BATCH * HALF or i == len(batch):
                    x, starts = windows(waiting)
                    scores.append(np.maximum.reduceat(network.scores(x), starts))
                    waiting, words = [], 0
            found = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.array(_sigmoid(found.astype(np.float64)), pa.float64())

    return score_texts(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model trained on ``labels`` calls toxic."""
    model = train_toxicity(docs.select("doc_id", "text"), labels)
    return docs.where(toxicity(docs.sparkSession, model, F.col("text")) < 0.5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model trained on the labelled ones not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
