"""Document quality by the votes of the most similar labelled documents.

Texts become latent-semantic vectors: counts of byte trigrams, hashed to a
fixed number of terms, and one term for words that only repeat the word before
them; weighted by rarity and projected on the leading singular vectors of the
labelled texts.  The labelled vectors are few and bounded, so
every task holds them all and computes the exact cosine with each of them,
block by block.  The nearest ones vote with their similarity as weight.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.text import WordHasher, text_slices

TERMS = 4096


def term_counts(hasher: WordHasher, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row for each text: how often each hashed trigram occurs in it, as log(1 + n).

    The last term is the share of words that repeat the word before them,
    scaled to weigh as much as all trigrams if every word does.
    """
    counts = np.zeros((len(at) - 1, TERMS), np.float32)
    x = data.astype(np.uint32)
    term = ((x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA6B)) ^ (x[2:] * np.uint32(0xC2B2AE35)))
    term = ((term * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        if b - a >= 3:
            counts[i] = np.bincount(term[a:b - 2] % (TERMS - 1), minlength=TERMS)
    counts = np.log1p(counts)
    words, first = hasher(data, at)
    again = np.r_[False, words[1:] == words[:-1], False]
    again[first] = False  # a text's first word follows none
    same = np.concatenate([[0], np.cumsum(again[:len(words)])])
    share = (same[first[1:]] - same[first[:-1]]) / np.maximum(np.diff(first), 1)
    counts[:, -1] = share * np.linalg.norm(counts, axis=1)
    return counts


@dataclass
class LabelledVectors:
    """Unit vectors of the labelled texts, their labels, and the projection that made them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def votes(self, counts: np.ndarray, neighbours: int, block: int = 256) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, by similarity; 0 for a text without a neighbour."""
        scores = np.zeros(len(counts))
        k = min(neighbours, len(self.labels))
        for i in range(0, len(counts) if k else 0, block):
            cosine = _unit(counts[i:i + block] @ self.projection) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8  # near 1 all are alike
            total = weight.sum(axis=1)
            scores[i:i + block] = np.where(total > 0, (weight * self.labels[near]).sum(axis=1)
                                           / np.maximum(total, 1e-30), 0)
        return np.clip(scores, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def latent_vectors(counts: np.ndarray, labels: np.ndarray, dimensions: int) -> LabelledVectors:
    """Fit the projection to the labelled counts (randomised singular value decomposition) and apply it."""
    if not len(counts):
        return LabelledVectors(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = _unit(counts * rarity)
    basis = np.random.default_rng(7).standard_normal((TERMS, min(dimensions + 16, len(x)))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, directions = np.linalg.svd(x @ basis, full_matrices=False)
    projection = (rarity[:, None] * (basis @ directions.T[:, :dimensions])).astype(np.float32)
    return LabelledVectors(projection, _unit(counts @ projection), labels)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for i, j, data, at in text_slices(batch.column("text"), 1 << 20):
            rows = [r.tobytes() for r in term_counts(hasher, data, at).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(i, j - i), pa.array(rows)],
                                             names=["label", "counts"])


def fit(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", most_labelled: int = 6000, dimensions: int = 64) -> LabelledVectors:
    """Vectors of up to ``most_labelled`` labelled documents, drawn by a hash of their ids.

    ``training`` says which ids may be used.  Null labels and null texts are left out.
    """
    drawn = (labels.where(training & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
             .orderBy(F.xxhash64(id_col), id_col).limit(most_labelled))
    rows = (docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
            .join(F.broadcast(drawn), id_col).select(F.col("label").cast("double").alias("label"), "text")
            .mapInArrow(_counts, "label double, counts binary").collect())
    counts = np.array([np.frombuffer(r["counts"], np.float16) for r in rows], np.float32).reshape(-1, TERMS)
    return latent_vectors(counts, np.array([r["label"] for r in rows]), dimensions)


def scored(docs: DataFrame, model: LabelledVectors, id_col: str = "doc_id", text_col: str = "text",
           neighbours: int = 15) -> DataFrame:
    """``id`` and ``score`` (0 to 1, the higher the likelier label 1) of every document, from its whole text.

    Null and empty texts have no neighbours and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, j, data, at in text_slices(batch.column("text"), 1 << 20):
                scores = shared.value.votes(term_counts(hasher, data, at), neighbours)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), pa.array(scores)],
                                                 names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")
