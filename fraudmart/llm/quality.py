"""Score text quality with a k-nearest-neighbours model of labelled examples.

Each text is represented as a bag of hashed terms: words, word shapes and repetition patterns.
Latent semantic analysis of the examples projects these into a low-dimensional space. There, each
document is compared with every example and scored by a similarity-weighted vote of its nearest
neighbours.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, struct, xxhash64

from fraudmart.llm import documents
from fraudmart.llm.steps import Batches, map_batches, settle
from fraudmart.llm.words import (
    Words,
    buffers,
    combine_hashes,
    hash_ngrams,
    slice_bounds,
)
from fraudmart.session import ship_package

WORD_TERMS = 512
SHAPE_TERMS = 508
REPEAT_TERMS = 4
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS

_WEIGHT_DTYPE = np.float16
_BLOCK_ROWS = 256
_SMOOTHING = 0.02
# Character classes for word shapes. All other characters, mostly letters, are in class 0.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_BY_CODE_POINT = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHARACTER_CLASSES, start=1)
    for char in chars
}
_CLASS_BY_BYTE = np.array(
    [_CLASS_BY_CODE_POINT.get(byte, 0) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding labelled unit vectors and the projection into their latent space.

    Duplicate examples share one row of ``vectors``, with their count in ``copies`` and their mean
    label in ``labels``.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> QualityModel:
        """Fit a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        At most ``max_examples`` documents are sampled by a hash of their ids. This bounds the data
        collected to the driver (2 kB per example) and the model size (8 bytes per example per
        dimension). Null ids and labels are ignored, and multiple labels for one id are averaged.
        """
        weights, targets = _collect_training_examples(docs, labels, max_examples)
        idf = 1 + np.log((1 + len(targets)) / (1 + np.count_nonzero(weights, axis=0)))
        blocks = np.array_split(weights, len(weights) // _BLOCK_ROWS + 1)
        gram = sum(
            tfidf.T @ tfidf
            for tfidf in (_normalise_rows(block * idf) for block in blocks)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        top_components = np.flatnonzero(eigenvalues > 1e-9)[-dimensions:]
        projection = idf[:, None] * eigenvectors[:, top_components]

        latent = np.concatenate(
            [_normalise_rows(block @ projection) for block in blocks]
        )
        vectors, inverse = np.unique(latent.round(9), axis=0, return_inverse=True)
        counts = np.bincount(inverse)
        return cls(
            projection,
            vectors,
            np.bincount(inverse, targets) / counts,
            counts,
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column, from 0 to 1, that depends only on each row's full text.

        Text that isn't similar to any example, such as null or blank text, gets the mean training
        label. A model with no examples scores every text 0.5. Other columns are preserved.
        """
        ship_package(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(model_bc.value.scores_of(texts))

        # Mark the UDF as nondeterministic so that a filter on the score doesn't evaluate it twice.
        return docs.withColumn(
            "score", score_batch.asNondeterministic()(documents.text())
        )

    def scores_of(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        scores = np.full(len(texts), 0.5)
        if len(self.vectors):
            for start, end in _get_block_bounds(texts):
                scores[start:end] = self._vote(compute_term_weights(texts[start:end]))
        # Round off floating-point error in the matrix product, which varies with the other rows.
        return scores.round(9)

    def _vote(self, weights: np.ndarray) -> np.ndarray:
        similarities = _normalise_rows(weights @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.vectors))
        top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
        votes = (
            vote_weight(np.take_along_axis(similarities, top_k, axis=1))
            * self.copies[top_k]
        )
        total_votes = votes.sum(axis=1)
        positive_votes = (votes * self.labels[top_k]).sum(axis=1)
        default_scores = np.full(
            len(total_votes), np.average(self.labels, weights=self.copies)
        )
        return np.divide(
            positive_votes, total_votes, out=default_scores, where=total_votes > 0
        )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with only the input columns."""
    scored = model.score(docs.select(documents.text(), struct("*").alias("doc")))
    return documents.unnest_documents(scored.filter(col("score") >= min_score))


def vote_weight(similarities: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to vote weights.

    Weights rise steeply as similarity nears 1, so a few close examples outweigh many distant ones.
    """
    return similarities.clip(min=0) / (1 - similarities + _SMOOTHING) ** 2


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a vector of ``NUM_TERMS`` square-root term frequencies for each text."""
    words = Words.of(texts)
    lowercase_hashes = Words(pc.ascii_lower(words.flat), words.offsets).hashes
    term_groups = (
        (lowercase_hashes % np.uint64(WORD_TERMS), WORD_TERMS),
        (_hash_word_shapes(words) % np.uint64(SHAPE_TERMS), SHAPE_TERMS),
        (_flag_repetitions(lowercase_hashes, words.owners), REPEAT_TERMS),
    )
    term_counts = [
        np.bincount(
            words.owners * size + terms.astype(np.int64), minlength=len(texts) * size
        )
        for terms, size in term_groups
    ]
    return np.sqrt(
        np.hstack([counts.reshape(len(texts), -1) for counts in term_counts])
    ).astype(_WEIGHT_DTYPE)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's length bucket and the classes of its first, middle and last bytes."""
    data, offsets = buffers(words.flat)
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    char_classes = np.zeros(len(first_indices), np.uint64)
    for indices in (first_indices, (first_indices + last_indices) // 2, last_indices):
        char_classes = char_classes << np.uint64(3) | _CLASS_BY_BYTE[data[indices]]
    return combine_hashes(
        char_classes, np.digitize(np.diff(offsets), [2, 5, 25]).astype(np.uint64)
    )


def _flag_repetitions(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag each word: 1 if it repeats the previous word, plus 2 if it ends a repeated trigram."""
    doc_word_hashes = combine_hashes(doc_indices.astype(np.uint64), hashes)
    flags = np.zeros(len(doc_word_hashes), np.int64)
    _, first_seen = np.unique(hash_ngrams(doc_word_hashes, 3), return_index=True)
    flags[2:] = 2
    flags[first_seen + 2] = 0
    flags[1:] += doc_word_hashes[1:] == doc_word_hashes[:-1]
    return flags


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _get_block_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return row ranges that limit both the text size and the similarity matrix size per block."""
    return [
        (block_start, min(block_start + _BLOCK_ROWS, end))
        for start, end in slice_bounds(texts)
        for block_start in range(start, end, _BLOCK_ROWS)
    ]


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect term weights and labels for up to ``limit`` documents, in deterministic order."""
    texts = docs.select(documents.doc_id(), documents.text())
    doc_labels = labels.filter("label IS NOT NULL").groupBy(documents.doc_id())
    doc_labels = doc_labels.agg(avg(col("label").cast("double")).alias("label"))
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled = (
        doc_labels.join(texts, "doc_id", "left_semi").orderBy(*hash_order).limit(limit)
    )
    schema = "doc_id bigint, label double, weights binary"
    vectorised = map_batches(
        texts.join(broadcast(sampled), "doc_id"), _vectorise_batches, schema
    )
    # Ids may be duplicated, so apply the limit again after the join.
    examples = (
        settle(vectorised, "examples")
        .orderBy(*hash_order, "weights")
        .limit(limit)
        .toArrow()
    )
    weights = np.frombuffer(b"".join(examples["weights"].to_pylist()), _WEIGHT_DTYPE)
    return weights.reshape(-1, NUM_TERMS), examples["label"].to_numpy()


def _vectorise_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in _get_block_bounds(batch["text"]):
            block = batch[start:end]
            weights = pa.array(
                [row.tobytes() for row in compute_term_weights(block["text"])]
            )
            yield block.select(["doc_id", "label"]).append_column("weights", weights)
