"""Language of a text by its nearest centroid of character n-grams.

A text becomes a vector of hashed two- and three-byte n-grams of its lower-case letters,
weighted by TF-IDF and scaled to length one. Each language has several centroids, found
by clustering a bounded sample of its texts. The nearest centroid by cosine gives the
language; a text that is much farther from it than the sample's texts are is rejected.

Null texts and texts without a letter have the language `und`, score 0, and are rejected.
Rows without a language are never learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.tables import written
from monthline.llm.text import TextBlock, utf8_blocks
from monthline.sources.tables import read_table

BUCKETS = 8192
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
# A text is rejected below this share of the similarity that nearly all sample texts reach.
REJECT_SHARE = 0.25

_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_KEPT = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


@dataclass
class LanguageModel:
    names: list[str]  # language of each centroid
    centroids: np.ndarray
    floors: np.ndarray  # least similarity accepted by each centroid
    weights: np.ndarray  # inverse document frequencies

    def nearest(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each text, and the cosine with it."""
        cosines = vectors(block, self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best]


def counts(block: TextBlock) -> np.ndarray:
    """N-gram counts of every text: one row a text, one column a bucket."""
    data = _KEPT[block.data]
    text = np.repeat(np.arange(len(block)) * BUCKETS, np.diff(block.offsets))
    pair = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(0xC2B2AE3D) + data[2:] * np.uint32(0x27D4EB2F)
    found = np.zeros(len(block) * BUCKETS)
    for size, grams in ((2, pair), (3, triple)):
        if len(data) >= size:
            inside = text[: len(grams)] == text[size - 1 :]
            found += np.bincount(text[: len(grams)][inside] + (grams[inside] >> np.uint32(19)), minlength=len(found))
    return found.reshape(len(block), BUCKETS).astype(np.float32)


def vectors(block: TextBlock, weights: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts(block)) * weights
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; first centres lie far apart."""
    centres = [rows.mean(axis=0)]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin(np.max(rows @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(8):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.array([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from about SAMPLE_PER_LANGUAGE texts of each language, chosen by their hash."""
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text <> '' AND lang IS NOT NULL")
    share = rows.groupBy("lang").agg((F.lit(SAMPLE_PER_LANGUAGE) / F.count("*")).alias("share"))
    sample = written(rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
                     .drop("share").distinct(), "language_sample")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, holders = 0, np.zeros(BUCKETS)
        for batch in batches:
            for block in utf8_blocks(batch.column(0), lower=True):
                texts += len(block)
                holders += (counts(block) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([holders.tobytes()])], ["texts", "holders"])

    seen = sample.select("text").coalesce(8).mapInArrow(presence, "texts long, holders binary").collect()
    texts = sum(r.texts for r in seen)
    holders = sum((np.frombuffer(r.holders) for r in seen), np.zeros(BUCKETS))
    weights = np.log((1 + texts) / (1 + holders)).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        own = np.concatenate([vectors(b, weights) for b in utf8_blocks(pa.array(group["text"], pa.string()), lower=True)])
        centres = _cluster(own, CENTROIDS)
        floor = np.quantile((own @ centres.T).max(axis=1), 0.01)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "floor": floor, "centre": [c.astype(np.float32).tobytes() for c in centres]})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, floor double, centre binary").orderBy("lang").collect()
    centroids = np.array([np.frombuffer(r.centre, np.float32) for r in found]).reshape(-1, BUCKETS)
    return LanguageModel([r.lang for r in found], centroids, np.array([REJECT_SHARE * r.floor for r in found]), weights)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, language, score, accepted); score is the cosine with the nearest centroid."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.names, UNKNOWN], object)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for block in utf8_blocks(batch.column(1), lower=True):
                some = lettered[block.first : block.first + len(block)]
                if known.names:
                    best, cosine = known.nearest(block)
                else:
                    best, cosine = np.zeros(len(block), int), np.zeros(len(block))
                    some = np.zeros(len(block), bool)
                score = np.where(some, np.clip(cosine, 0, 1), 0.0)
                accepted = some & (cosine >= known.floors[best]) if known.names else some
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(names[np.where(some, best, -1)], pa.string()),
                     pa.array(score.astype(float)), pa.array(accepted)], ["id", "language", "score", "accepted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"id {kind}, language string, score double, accepted boolean")
            .withColumnRenamed("id", id_column))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from a model of four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
