"""A quality classifier for documents: naive Bayes support vectors.

A document is the set of its words and of short runs of word shapes (capitals,
digits, punctuation, a word said again), hashed to a fixed number of features.
Each feature is scaled by the logarithm of how much more often good documents
have it than bad ones; a linear model with hinge loss is then fitted to the
scaled sets by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.hashing import SPACED, Slices, mixed, text_chunks, word_bounds

FEATURE_BITS = 18
# Labelled documents that a model is fitted on, about; of more, a hash of the id chooses.
TRAINING_ROWS = 20_000
_PASSES = 12
_COST = 1.0
_SMOOTHING = 1.0
# How steeply scores leave one half with the distance from the boundary.
_STEEPNESS = 4.0

# Letters of one kind read alike, punctuation as it is.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[0x80:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of texts lying one after another: (text, feature) pairs in order."""
    starts, ends, _ = word_bounds(data, offsets, SPACED)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    words = Slices(data)(starts, ends)
    shaped = Slices(_SHAPE[data])
    shapes = shaped(starts, np.minimum(starts + 2, ends)) + mixed(shaped(np.maximum(ends - 3, starts), ends))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    shapes = mixed(shapes + again)
    found = [(owner, words), (owner, mixed(shapes))]
    runs = shapes
    for length in (2, 3):
        runs = mixed(runs[: len(runs) - 1] * np.uint64(31) + shapes[length - 1 :]) if len(runs) else runs
        whole = owner[: len(runs)] == owner[length - 1 :][: len(runs)]
        found.append((owner[: len(runs)][whole], runs[whole] + np.uint64(length)))
    texts = np.concatenate([o for o, _ in found]).astype(np.uint64) << np.uint64(FEATURE_BITS)
    pairs = np.unique(texts | np.concatenate([h >> np.uint64(64 - FEATURE_BITS) for _, h in found]))
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            text, feature = features(data, offsets)
            cuts = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(cuts, feature.astype(np.int32))],
                ["good", "features"],
            )


def fit(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weights per feature, and the bias last, from feature sets and their labels."""
    size = 1 << FEATURE_BITS
    weights = np.zeros(size + 1)
    if not 0 < good.sum() < len(good):  # no or one class: every document gets it
        weights[-1] = 1.0 if good.all() else -1.0
        return weights
    counts = [np.bincount(np.concatenate([s for s, g in zip(sets, good, strict=True) if g == side]), minlength=size)
              for side in (True, False)]
    rates = [(c + _SMOOTHING) / (n + 2 * _SMOOTHING) for c, n in zip(counts, (good.sum(), (~good).sum()), strict=True)]
    ratios = np.log(rates[0] / rates[1])
    rows = []
    for features_, label in zip(sets, good, strict=True):
        values = ratios[features_]
        norm = max(np.sqrt(values @ values), 1e-9)
        rows.append((np.append(features_, size), np.append(values / norm, 1.0), 1.0 if label else -1.0))
    alphas, order = np.zeros(len(rows)), np.random.default_rng(1)
    # Errors on the rarer class cost more, so that it is not given up.
    costs = np.where(good, _COST, _COST * np.sqrt(good.sum() / (~good).sum()))
    for _ in range(_PASSES):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            gradient = label * (weights[at] @ values) - 1
            alpha = min(max(alphas[i] - gradient / 2.0, 0.0), costs[i])
            if alpha != alphas[i]:
                weights[at] += (alpha - alphas[i]) * label * values
                alphas[i] = alpha
    # Scoring divides by the norm of the ratios, so both are needed per feature.
    return np.concatenate([weights[:-1] * ratios, ratios**2, weights[-1:]])


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets, good = [], []
    for batch in batches:
        lists = batch.column(1)
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets += [values[a:b].copy() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        good += batch.column(0).to_pylist()
    model = fit(sets, np.array(good, dtype=bool))
    yield pa.RecordBatch.from_arrays([pa.array([model.astype(np.float32).tobytes()], pa.binary())], ["model"])


def trained(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> bytes:
    """A model from documents and their labels (doc_id, good as boolean).

    Rows without an id or a label are left out. Beyond ``training_rows`` labels
    a part of about that many is used, chosen by a hash of the id, so memory
    for fitting stays bounded and the same rows are chosen each time.
    """
    known = storage.saved(labels.where("doc_id is not null and good is not null").distinct(), "quality_labels")
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    sets = storage.saved(rows.mapInArrow(_feature_sets, "good boolean, features array<int>"), "quality_features")
    return bytes(sets.repartition(1).mapInArrow(_fit_rows, "model binary").first().model)


def _scores_by(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(model, dtype=np.float32).astype(np.float64)
        size = 1 << FEATURE_BITS
        squares = weights[size:-1] if len(weights) > size + 1 else np.ones(size)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, end, data, offsets in text_chunks(batch.column(batch.num_columns - 1)):
                text, feature = features(data, offsets)
                sums = np.bincount(text, weights[feature], minlength=end - row)
                norms = np.sqrt(np.bincount(text, squares[feature], minlength=end - row))
                scores[row:end] = sums / np.maximum(norms, 1e-9) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(1 / (1 + np.exp(-_STEEPNESS * scores)))],
                [*batch.schema.names[:-1], "score"],
            )

    return run


def scored(rows: DataFrame, text: str, model: bytes) -> DataFrame:
    """``rows`` with the column ``text`` replaced by ``score``, from 0 (bad) to 1 (good).

    Only the text decides. A null text scores like an empty one, which has no
    features and gets what the model gives by default.
    """
    ordered = rows.select(*[c for c in rows.columns if c not in (text, "score")], text)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields[:-1]]
    return ordered.mapInArrow(_scores_by(model), ", ".join([*kept, "score double"]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: doc_id and good, without held-out documents."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", (F.col("quality") == 1).alias("good"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least one half, with all their columns."""
    model = trained(docs, quality_labels(labels))
    return scored(docs.select(F.struct("*").alias("document"), "text"), "text", model).where("score >= 0.5").select("document.*")
