"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Based on Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017). The
risk on clean text is estimated as the risk on all text minus the toxic contribution. A negative
estimate indicates overfitting, so the optimizer takes a gradient ascent step to correct it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import quoted
from staycast.llm.support.arrays import (
    distinct,
    find,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from staycast.llm.support.frames import (
    annotate,
    share,
    materialize_and_aggregate,
    text_or_empty,
)
from staycast.llm.support.words import Words, chunk_slices, folded_words
from staycast.sources.folders import Folder

STEM_LETTERS = 5
MIN_POSITIVES_PER_WORD = 2
MIN_EVIDENCE = 2.0
DOCS_PER_CLASSIFIER = 50_000
STEPS = 400
LEARNING_RATE = 0.1
SPARSITY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over binary presence features for hashed words and stems."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1, where 0.5 or above means likely toxic.

        The score depends only on the text, and word weights are not normalized by text length. Null
        and empty texts get the lowest score, and duplicate rows get identical scores. An existing
        ``toxicity`` column is replaced, and empty input produces empty output.
        """
        vocabulary = self.words
        weights = np.append(self.weights, self.bias)

        def score_chunk(texts: pa.Array) -> list[np.ndarray]:
            examples = Examples.of(
                _extract_features(texts, vocabulary), np.ones(len(texts))
            )
            return [_sigmoid(examples.margins(weights))]

        return annotate(docs, text_col, score_chunk, "toxicity double")


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_positives: int = 20_000,
    max_words: int = 5_000,
) -> ToxicityModel:
    """Fit a model from ``confirmed`` toxic document ids; ``prior`` is the corpus's toxic fraction.

    Up to ``max_positives`` ids are sampled by hash. Null and unknown ids are ignored, and positive
    texts are deduplicated. All documents are used as unlabelled examples. The features are the
    ``max_words`` words and stems most significantly overrepresented in the positives. One classifier
    is trained per corpus partition against all positives, and their weights are averaged. If no word
    qualifies, as with empty input, every text's score is the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    spark = docs.sparkSession
    texts = docs.select(F.col(quoted(id_col)), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    toxic_ids = confirmed.select(F.col(quoted(id_col)).alias("id")).dropna().distinct()
    toxic_ids = toxic_ids.orderBy(F.xxhash64("id"), "id").limit(max_positives)
    with Folder.temporary(spark, "toxicity") as staging_dir:
        toxic_df = (
            texts.join(F.broadcast(toxic_ids), "id", "left_semi")
            .select("text")
            .distinct()
        )
        toxic_df, n_toxic = materialize_and_aggregate(
            toxic_df, F.count("*"), staging_dir
        )
        vocabulary, n_docs = _select_discriminative_words(
            toxic_df, n_toxic, texts, prior, max_words
        )
        if not len(vocabulary):
            return ToxicityModel(
                vocabulary, np.zeros(0), math.log((prior + 1e-9) / (1 - prior + 1e-9))
            )
        positives = share(
            spark, Examples.counted(_count_examples(toxic_df, vocabulary).toArrow())
        )

    def train_partition(partition: pa.Table) -> pa.Table:
        weights = minimize_risk(
            positives.value,
            Examples.counted(partition),
            prior,
            len(vocabulary),
            SPARSITY * prior / n_toxic,
        )
        return pa.table(
            {"weights": [weights * partition["count"].to_numpy().sum() / n_docs]}
        )

    partition_id = F.pmod(
        F.xxhash64("id", "text"), F.lit(math.ceil(n_docs / DOCS_PER_CLASSIFIER))
    )
    unlabelled = _count_examples(texts, vocabulary, partition_id.alias("part"))
    classifiers = unlabelled.groupBy("part").applyInArrow(
        train_partition, "weights array<double>"
    )
    weight_sums = classifiers.select(F.posexplode("weights")).groupBy("pos").sum("col")
    mean_weights = np.array([total for _, total in sorted(weight_sums.collect())])
    return ToxicityModel(vocabulary, mean_weights[:-1], float(mean_weights[-1]))


class Examples(NamedTuple):
    """Sparse examples: flattened feature indices, row lengths and normalized sample weights."""

    features: np.ndarray
    sizes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, counts: np.ndarray) -> Examples:
        """Build examples from each row's feature list and document count."""
        flat_features = features.flatten().to_numpy().astype(np.intp)
        return cls(
            flat_features, features.value_lengths().to_numpy(), counts / counts.sum()
        )

    @classmethod
    def counted(cls, table: pa.Table) -> Examples:
        """Build examples from ``features`` and ``count``, sorted by ``lot`` for determinism."""
        table = table.sort_by("lot")
        return cls.of(table["features"].combine_chunks(), table["count"].to_numpy())

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the classifier's margin for each row. The last weight is the bias."""
        margins = np.full(len(self.sizes), weights[-1])
        non_empty = self.sizes > 0
        starts = lengths_to_offsets(self.sizes)[:-1][non_empty]
        margins[non_empty] += np.add.reduceat(weights.take(self.features), starts)
        return margins

    def toxic_rate(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss with all rows labelled clean) and its gradient."""
        scores = _sigmoid(self.margins(weights))
        margin_grads = self.shares * scores * (1 - scores)
        gradient = np.bincount(
            self.features, np.repeat(margin_grads, self.sizes), len(weights) - 1
        )
        return (self.shares * scores).sum(), np.append(gradient, margin_grads.sum())


def minimize_risk(
    positives: Examples,
    unlabelled: Examples,
    prior: float,
    n_features: int,
    penalty: float,
) -> np.ndarray:
    """Minimize the non-negative risk using Adam with an L1 ``penalty``.

    Word weights are kept non-negative so that adding harmless text cannot mask toxic content.
    """
    weights, first_moment, second_moment = np.zeros((3, n_features + 1))
    for step in range(1, STEPS + 1):
        positive_rate, positive_grad = positives.toxic_rate(weights)
        unlabelled_rate, unlabelled_grad = unlabelled.toxic_rate(weights)
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_rate - prior * positive_rate >= 0:
            gradient = negative_risk_grad - prior * positive_grad
        else:
            gradient = -negative_risk_grad
        gradient[:-1] += penalty
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        weights -= LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def _select_discriminative_words(
    toxic_df: DataFrame, n_toxic: int, texts: DataFrame, prior: float, limit: int
) -> tuple[np.ndarray, int]:
    """Return the word hashes significantly overrepresented in the positives, and the corpus size."""
    if not n_toxic:
        return np.zeros(0, np.int64), 0
    n_docs, observed = texts.count(), F.col("seen")
    candidates = _count_document_frequency(toxic_df, "seen").filter(
        observed >= min(MIN_POSITIVES_PER_WORD, n_toxic)
    )
    expected = F.col("overall") / n_docs * n_toxic
    # A word exclusive to toxic texts has a lift of 1 / prior. Anything higher is sampling noise.
    lift = F.least(
        F.greatest(observed / expected, F.lit(1.0)), F.lit(1 / max(prior, 1e-9))
    )
    log_likelihood_ratio = observed * F.log(lift) - expected * (lift - 1)
    counts = candidates.join(_count_document_frequency(texts, "overall"), "word")
    ranked = counts.filter(log_likelihood_ratio >= MIN_EVIDENCE).orderBy(
        log_likelihood_ratio.desc(), observed.desc(), "word"
    )
    return ranked.limit(limit).toArrow()["word"].to_numpy(), n_docs


def _count_document_frequency(texts: DataFrame, name: str) -> DataFrame:
    """Return each word or stem hash in ``word``, with its document frequency aliased to ``name``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                words = folded_words(batch["text"][chunk])
                term_hashes = _hash_words_and_stems(words)
                vocabulary = distinct(np.concatenate(term_hashes))
                indices = (
                    _lookup_feature_indices(words, term_hashes, vocabulary)
                    .flatten()
                    .to_numpy()
                )
                yield pa.record_batch(
                    {"word": vocabulary, "texts": np.bincount(indices)}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word long, texts long"
    )
    return partial_counts.groupBy("word").agg(F.sum("texts").alias(name))


def _count_examples(texts: DataFrame, vocabulary: np.ndarray, *by: Column) -> DataFrame:
    features_df = annotate(
        texts,
        "text",
        lambda chunk: [_extract_features(chunk, vocabulary)],
        "features array<int>",
    )
    return (
        features_df.groupBy(*by, "features")
        .count()
        .withColumn("lot", F.xxhash64("features"))
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    words = folded_words(texts)
    return _lookup_feature_indices(words, _hash_words_and_stems(words), vocabulary)


def _hash_words_and_stems(words: Words) -> list[np.ndarray]:
    """Hash the distinct words and their stems, so that inflected forms share a feature."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary.cast(pa.large_string()), 0, STEM_LETTERS
    )
    return [
        words.hashes(),
        words._replace(vocabulary=stems.cast(pa.large_binary())).hashes(),
    ]


def _lookup_feature_indices(
    words: Words, term_hashes: list[np.ndarray], vocabulary: np.ndarray
) -> pa.Array:
    """Return the sorted, distinct vocabulary indices of the words and stems in each text."""
    text_ids = lengths_to_run_ids(words.counts)
    entries = []
    for hashes in term_hashes:
        features = find(vocabulary, hashes)[words.ids]
        entries.append((text_ids << 32 | features)[features >= 0])
    entries = distinct(np.concatenate(entries))
    return to_list_array(
        np.bincount(entries >> 32, minlength=len(words.counts)), entries & (2**32 - 1)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
