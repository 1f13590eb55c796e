"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letters' n-grams, weighted by TF-IDF and
scaled to length one. Each language's vectors are clustered, so that short
and long texts or different registers get centroids of their own. A text
takes the language of the centroid with the largest cosine; one that is
farther from every centroid than the training texts were is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import packed_rows, slices

FEATURES = 1 << 13
LONGEST_GRAM = 3
UNDETERMINED = "und"
#: Characters counted at once; n-grams do not cross such a cut in a longer text.
PIECE = 1 << 20
#: A text may be this much less similar than the least similar training text, since few words say little.
SLACK = 0.5


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed n-grams of letters, one row a text, and whether a text has any letter."""
    letter = _letters()
    counts = np.zeros((len(texts), FEATURES), np.float32)
    lettered = np.zeros(len(texts), bool)
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            piece = f" {text[at : at + PIECE]} ".lower().encode("utf-32-le", "replace")
            codes = np.frombuffer(piece, np.uint32)
            inside = letter[codes]
            if not inside.any():
                continue
            lettered[row] = True
            codes = np.where(inside, codes, 0)
            hashed = codes * np.uint32(2654435761)
            grams = [hashed[inside]]
            for size in range(2, LONGEST_GRAM + 1):
                hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[size - 1 :]
                # A gram holds a letter, so runs of blanks and digits say nothing.
                grams.append(hashed[inside[size - 2 : len(hashed) + size - 2]] * np.uint32(3266489917))
            buckets = np.concatenate(grams) >> np.uint32(32 - FEATURES.bit_length() + 1)
            counts[row] += np.bincount(buckets, minlength=FEATURES)
    return counts, lettered


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts) * idf)


def _chunks(texts: list, size: int = 256) -> Iterator[list]:
    for at in range(0, len(texts), size):
        yield texts[at : at + size]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            for texts in _chunks(part.column("text").to_pylist()):
                found += (gram_counts(texts)[0] > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(found)], ["feature", "n"])


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(clusters, len(vectors)) and nearest.min() < 1 - 1e-6:
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        moved = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        moved = _unit(moved)
        if np.allclose(moved, centroids, atol=1e-6):
            break
        centroids = moved
    return centroids


def _centroids(idf: np.ndarray, clusters: int):
    """Fit one language; its texts are a bounded sample."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts, lettered = gram_counts(rows["text"].tolist())
        if not lettered.any():
            return pd.DataFrame({"language": [], "centroid": [], "least": []})
        vectors = weighted(counts[lettered], idf)
        centroids = clustered(vectors, clusters)
        least = float((vectors @ centroids.T).max(axis=1).min())
        packed = [c.astype(np.float32).tobytes() for c in centroids]
        return pd.DataFrame({"language": rows["language"].iloc[0], "centroid": packed, "least": least})

    return fit


@dataclass
class LanguageModel:
    """Centroids (one row each, of unit length), their languages and the least similarity each accepts."""

    languages: list[str]
    centroids: np.ndarray
    accepted: np.ndarray
    idf: np.ndarray


def fit_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", clusters: int = 4, sample_rows: int = 1000
) -> LanguageModel:
    """Learn centroids from labelled texts.

    Document frequencies count every labelled text. The clusters of a
    language are fitted on about ``sample_rows`` of its distinct texts,
    drawn by a hash of the text; languages with fewer use all. Rows without
    a text or language are passed over. A model of no rows knows no language.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    rows = rows.filter("text is not null and language is not null")
    totals = rows.groupBy("language").agg(
        F.count("*").alias("count"), F.approx_count_distinct("text", 0.02).alias("texts")
    ).collect()
    if not totals:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0), np.ones(FEATURES, np.float32))

    found = rows.select("text").mapInArrow(_document_frequencies, "feature long, n long")
    frequencies = np.ones(FEATURES)
    for r in found.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        frequencies[r["feature"]] += r["n"]
    idf = (np.log((2 + sum(r["count"] for r in totals)) / frequencies)).astype(np.float32)

    # Copies are drawn as one text, so they don't count. A tenth more makes up
    # for the error of the estimate: languages with few texts use them all.
    share = F.lit(1.0)
    for r in totals:
        share = F.when(F.col("language") == r["language"], 1.1 * sample_rows / max(r["texts"], 1)).otherwise(share)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)
    sample = rows.filter(drawn).distinct()
    fitted = sample.groupBy("language").applyInPandas(
        _centroids(idf, clusters), "language string, centroid binary, least double"
    )
    parts = sorted(fitted.collect(), key=lambda r: (r["language"], r["centroid"]))
    centroids = np.array([np.frombuffer(r["centroid"], np.float32) for r in parts]).reshape(-1, FEATURES)
    return LanguageModel([r["language"] for r in parts], centroids, SLACK * np.array([r["least"] for r in parts]), idf)


def _predictions(sent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centroids, accepted, idf = sent.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch, "text"):
                best, score = [], []
                for texts in _chunks(part.column("text").to_pylist()):
                    counts, lettered = gram_counts(texts)
                    if len(languages):
                        cosines = weighted(counts, idf) @ centroids.T
                        best.append(np.where(lettered, cosines.argmax(axis=1), len(languages)))
                        score.append(np.where(lettered, cosines.max(axis=1), 0))
                    else:
                        best.append(np.zeros(len(texts), int))
                        score.append(np.zeros(len(texts)))
                best, score = np.concatenate(best), np.concatenate(score).clip(0, 1).astype(float)
                rejected = score < np.append(accepted, np.inf)[best]
                columns = [part.column("row"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "language", "score", "rejected"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns the input row as the struct ``row``, the nearest centroid's
    ``language``, the cosine to it as ``score`` and whether the text is
    ``rejected`` as too far from all that was learned. Texts that are null
    or have no letter are ``und`` with score 0, and rejected.
    """
    context: SparkContext = documents.sparkSession.sparkContext
    sent = context.broadcast((model.languages, model.centroids, model.accepted, model.idf))
    rows = packed_rows(documents, text)
    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predictions(sent), f"row {row}, language string, score double, rejected boolean")
