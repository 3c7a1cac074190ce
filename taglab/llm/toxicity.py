"""Find toxic documents with a classifier chain.

The categories are predicted in order by linear models over the words of a text,
the first bytes and the last bytes of its words.  Each model also gets the
probabilities of the categories before it.  In training those come from models
that did not see the row (out-of-fold), so later models learn how far earlier
predictions can be trusted.

The chain is fitted to a bounded sample of labelled rows, in one task; scoring
reads every document once and moves no text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from taglab.llm.common import as_bytes, lower_words

SAMPLE_ROWS = 10_000  # labelled rows that the chain is fitted to, at most
FOLDS = 3
EVIDENCE = 4.5  # z score that a feature needs between the rows with and without a category
MODEL_FEATURES = 1_000  # features of a model, those with the highest z scores
PUNCTUATION = string.punctuation.encode()
_MASK = (1 << 63) - 1


def word_features(word: bytes) -> list[int]:
    """Hashes of a word without the punctuation around it, of its beginnings of 4 to 6 bytes and of the raw end."""
    bare = word.strip(PUNCTUATION)
    return [xxh3_64_intdigest(x) & _MASK for x in (bare, bare[:4] + b"<", bare[:5] + b"<", bare[:6] + b"<", word[-3:] + b">")]


def variety(words: int, distinct: int) -> int:
    """A feature for how varied the words of a text are, in eighths; all are small numbers, which no hash gives."""
    return 8 * distinct // max(words, 1)


@dataclass
class Model:
    """Log-odds of one category: bias + features present + logits of earlier categories."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-4, 1 - 1e-4)) - np.log1p(-np.clip(p, 1e-4, 1 - 1e-4))


def _fit_one(rows: np.ndarray, at: np.ndarray, names: np.ndarray, earlier: np.ndarray, truth: np.ndarray, used: np.ndarray) -> Model:
    """Logistic regression on the ``used`` rows, over the features that tell the category apart."""
    inside = used[rows]
    rows, at, n, positive = rows[inside], at[inside], used.sum(), (truth & used).sum()
    total, with_truth = np.bincount(at, minlength=len(names)), np.bincount(at, truth[rows], len(names))
    share = np.clip(total / max(n, 1), 1e-9, 1 - 1e-9)
    apart = with_truth / max(positive, 1) - (total - with_truth) / max(n - positive, 1)
    z = np.abs(apart) / np.sqrt(share * (1 - share) * (1 / max(positive, 1) + 1 / max(n - positive, 1)))
    chosen = np.flatnonzero((z >= EVIDENCE) & (total >= 3))
    chosen = np.sort(chosen[np.argsort(-z[chosen], kind="stable")[:MODEL_FEATURES]])
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    keep = column[at] >= 0
    rows, columns = rows[keep], column[at][keep]
    size, k = len(chosen), earlier.shape[1]
    w, mean, square = np.zeros(size + k + 1), np.zeros(size + k + 1), np.zeros(size + k + 1)
    w[-1] = np.log((positive + 0.5) / (n - positive + 0.5))
    for step in range(1, 201):  # Adam over all rows
        score = np.bincount(rows, w[:size][columns], len(truth)) + earlier @ w[size:-1] + w[-1]
        error = np.where(used, _logistic(score) - truth, 0) / max(n, 1)
        gradient = np.concatenate([np.bincount(columns, error[rows], size) if size else [], error @ earlier, [error.sum()]]) + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(names[chosen], w[:size], w[size:-1], float(w[-1]))


def _log_odds(model: Model, rows: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    score = earlier @ model.earlier + model.bias
    if len(model.features):
        at = np.minimum(np.searchsorted(model.features, features), len(model.features) - 1)
        hit = model.features[at] == features
        score = score + np.bincount(rows[hit], model.weights[at[hit]], len(earlier))
    return score


def fit_models(rows: np.ndarray, features: np.ndarray, truths: np.ndarray) -> list[Model]:
    """One model for each column of ``truths``; (rows, features) lists the features present in each row."""
    names, at, total = np.unique(features, return_inverse=True, return_counts=True)
    common = total >= 3
    known_rows, known_at, known = rows[common[at]], (np.cumsum(common) - 1)[at[common[at]]], names[common]
    fold, earlier, models = np.arange(len(truths)) % FOLDS, np.empty((len(truths), 0)), []
    for truth in truths.T.astype(bool):
        models.append(_fit_one(known_rows, known_at, known, earlier, truth, np.ones(len(truth), bool)))
        unseen = np.zeros(len(truth))
        for k in range(FOLDS):
            part = _fit_one(known_rows, known_at, known, earlier, truth, fold != k)
            unseen[fold == k] = _log_odds(part, rows, features, earlier)[fold == k]
        earlier = np.column_stack([earlier, _logit(_logistic(unseen))])
    return models


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS) -> list[Model]:
    """Fit a chain for 0/1 columns of ``labels``, in the order given.

    Rows with a NULL doc_id, label or text are left out, and repeated labels of
    a document count once.  Of more than ``sample_rows`` labelled documents,
    those with the smallest hashes are taken.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("__id"), *categories).dropna().dropDuplicates(["__id"])
    sample = usable.orderBy(F.xxhash64("__id"), "__id").limit(sample_rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), F.col("doc_id") == F.col("__id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in as_bytes(batch["text"]):
                words = lower_words(text)
                distinct = set(words)
                found.append(list({f for w in distinct for f in word_features(w)} | {variety(len(words), len(distinct))}))
            yield pa.RecordBatch.from_arrays([batch["__id"], batch["truth"], pa.array(found, pa.list_(pa.int64()))], ["id", "truth", "features"])

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("id", kind="stable").drop_duplicates("id")
        rows = np.repeat(np.arange(len(sample)), sample["features"].map(len))
        models = fit_models(rows, np.concatenate(sample["features"].to_list()), np.stack(sample["truth"].to_list()))
        return pd.DataFrame([(i, m.features, m.weights, m.earlier, m.bias) for i, m in enumerate(models)], columns=["place", "features", "weights", "earlier", "bias"])

    truth = F.array(*[F.col(c).cast("int") for c in categories]).alias("truth")
    features = texts.select("__id", truth, "text").mapInArrow(extract, "id long, truth array<int>, features array<long>")
    fitted = features.groupBy().applyInPandas(fit, "place int, features array<long>, weights array<double>, earlier array<double>, bias double")
    models = [Model(np.array(r["features"], np.int64), np.array(r["weights"]), np.array(r["earlier"]), r["bias"]) for r in fitted.orderBy("place").collect()]
    return models or [Model(np.empty(0, np.int64), np.empty(0), np.zeros(i), -30.0) for i in range(len(categories))]


class Scorer:
    """Applies a chain; remembers which words carry features that a model uses."""

    def __init__(self, models: list[Model], limit: int = 300_000):
        self.models, self.limit = models, limit
        self.used = {f for m in models for f in m.features.tolist()}
        self.words: dict[bytes, tuple[int, ...]] = {}

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """One row for each text, one column for each category."""
        rows, features = [], []
        for i, text in enumerate(texts):
            words = lower_words(text)
            distinct = set(words)
            if len(self.words) > self.limit:
                self.words = {}
            for word in [w for w in distinct if w not in self.words]:
                self.words[word] = tuple(f for f in word_features(word) if f in self.used)
            present = set().union(*filter(None, map(self.words.__getitem__, distinct))) | {variety(len(words), len(distinct))}
            features += present
            rows += [i] * len(present)
        rows, features = np.array(rows, np.int64), np.array(features, np.int64)
        earlier = np.empty((len(texts), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, _logit(_logistic(_log_odds(model, rows, features, earlier)))])
        return _logistic(earlier)


def score_categories(docs: DataFrame, models: list[Model], categories: list[str]) -> DataFrame:
    """doc_id and the probability of each category, for every row; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models)
        for batch in batches:
            found = scorer.probabilities(as_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T)], ["doc_id", *categories])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(["doc_id long", *[f"{c} double" for c in categories]]))


def without_category(docs: DataFrame, models: list[Model], place: int, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose probability of the category at ``place`` is below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models)
        for batch in batches:
            yield batch.filter(pa.array(scorer.probabilities(as_bytes(batch["text"]))[:, place] < threshold))

    return docs.mapInArrow(run, docs.schema)
