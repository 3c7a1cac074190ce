"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of a letter trigram
binds (multiplies) its letters' vectors, each rotated by its place.  Bundling
(adding) the trigram vectors of all texts of a language gives the language's
prototype, and a text goes to the language whose prototype is nearest by cosine.

A bundle is a sum, so the product of a text's bundle with a prototype is the
sum of its trigrams' products.  Those are computed once for each trigram and
task.  Trigram vectors are nearly orthogonal, which gives the length of the
text's bundle as sqrt(dimensions * sum of squared trigram counts).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNKNOWN = "und"
_PLACE = 21  # bits of a code point
_CHUNK = 2048  # trigram vectors held at once


class Trigrams:
    """Trigrams of letters, and their vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.letters: dict[int, np.ndarray] = {}

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigram codes of a text with their counts; anything between words counts as one gap."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letter = self.is_letter[points]
        if not letter.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        points = np.where(letter, points, 0)
        points = np.concatenate([[0], points[letter | np.concatenate([[False], letter[:-1]])], [0]])
        codes = points[:-2] << 2 * _PLACE | points[1:-1] << _PLACE | points[2:]
        return np.unique(codes[points[1:-1] > 0], return_counts=True)

    def letter(self, point: int) -> np.ndarray:
        if point not in self.letters:
            signs = np.random.default_rng(point).integers(0, 2, self.dimensions, np.int8)
            self.letters[point] = signs * np.int8(2) - np.int8(1)
        return self.letters[point]

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        bound = np.ones((len(codes), self.dimensions), np.int8)
        for place in range(3):
            points, at = np.unique(codes >> place * _PLACE & (1 << _PLACE) - 1, return_inverse=True)
            bound *= np.stack([np.roll(self.letter(int(p)), place) for p in points])[at]
        return bound


def language_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The bundle of all trigram vectors of each ``lang``, over the rows with text and lang.

    Tasks bundle what they read, and Spark adds one vector for each task and
    language, so hot languages cost nothing extra.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, totals = Trigrams(dimensions), defaultdict(lambda: defaultdict(int))
        for batch in batches:
            found = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found[lang].append(trigrams.counts(text.as_py()))
            for lang, parts in found.items():
                codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                sums = np.bincount(at, np.concatenate([n for _, n in parts]), len(codes))
                total = totals[lang]
                for code, n in zip(codes.tolist(), sums.tolist()):
                    total[code] += n
        for lang, total in totals.items():
            vector, codes = np.zeros(dimensions), np.fromiter(total, np.int64, len(total))
            counts = np.fromiter(total.values(), np.float64, len(total))
            for i in range(0, len(codes), _CHUNK):
                vector += counts[i : i + _CHUNK] @ trigrams.vectors(codes[i : i + _CHUNK]).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * dimensions, "place": np.arange(dimensions), "value": vector})

    parts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(bundle, "lang string, place long, value double")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).select("lang", "v.value").collect()
    return {r["lang"]: np.array(r["value"]) for r in sorted(rows, key=lambda r: r["lang"]) if any(r["value"])}


class Classifier:
    """Scores texts against prototypes; remembers the products of trigrams seen before."""

    def __init__(self, prototypes: dict[str, np.ndarray], limit: int = 2_000_000):
        self.langs, self.limit = [*prototypes, UNKNOWN], limit
        matrix = np.stack(list(prototypes.values())) if prototypes else np.zeros((1, DIMENSIONS))
        self.unit = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)).T.astype(np.float32)
        self.trigrams = Trigrams(matrix.shape[1])
        self.codes, self.products = np.empty(0, np.int64), np.empty((0, matrix.shape[0]))

    def learn(self, codes: np.ndarray) -> None:
        new = np.setdiff1d(codes, self.codes)
        if len(new):
            products = [self.trigrams.vectors(new[i : i + _CHUNK]).astype(np.float32) @ self.unit for i in range(0, len(new), _CHUNK)]
            if len(self.codes) > self.limit:
                self.codes, self.products, new = np.empty(0, np.int64), self.products[:0], codes
                return self.learn(codes)
            both = np.concatenate([self.codes, new])
            order = np.argsort(both)
            self.codes, self.products = both[order], np.concatenate([self.products, *products])[order]

    def classify(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The nearest language and its cosine (0 to 1) for each text; ``und`` and 0 without letters."""
        found = [self.trigrams.counts(t.as_py()) for t in texts]
        if found:
            self.learn(np.unique(np.concatenate([c for c, _ in found])))
        langs, scores = [], []
        for codes, counts in found:
            if not len(codes) or len(self.langs) == 1:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            products = counts @ self.products[np.searchsorted(self.codes, codes)]
            best = int(products.argmax())
            length = np.sqrt(self.trigrams.dimensions * float(counts @ counts))
            langs.append(self.langs[best])
            scores.append(min(1.0, max(0.0, float(products[best]) / length)))
        return langs, scores


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score of every row.

    Reads doc_id and text only.  NULL, empty and letterless texts get ``und``
    with score 0; equal cosines go to the first language by name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(prototypes)
        for batch in batches:
            langs, scores = classifier.classify(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, prototypes: dict[str, np.ndarray], least: float) -> DataFrame:
    """The rows, with all their columns, whose text is in a learned language with a score of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(prototypes)
        for batch in batches:
            langs, scores = classifier.classify(batch["text"])
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in zip(langs, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def id_remainder(modulus: int) -> Column:
    """crc32 of the decimal doc_id modulo ``modulus``; NULL ids give -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(-1))
