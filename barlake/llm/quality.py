"""A co-trained document quality classifier (Blum and Mitchell, "Combining Labeled and Unlabeled Data", 1998).

Two classifiers are trained on different views of a document. The content view uses only text features: word and
character n-grams (see :mod:`barlake.llm.vocabulary`), character class ratios, repetition and line layout. The page view
uses only metadata columns. In each round, both score a new pool of unlabelled documents, and each one's high-confidence
predictions become pseudo-labels for the other. Finally, both are calibrated on held-out labelled rows, and a third
model combines their predictions.

The labels cannot cover every kind of low-quality text, so the score is capped at the probability that the text comes
from the positive examples' vocabulary rather than noise. This rejects gibberish and any language with no positive
examples.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barlake.llm.batches import (
    as_bytes,
    as_list,
    broadcast_cached_factory,
    slice_by_bytes,
)
from barlake.llm.joins import text_hash
from barlake.llm.labels import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    sample_documents,
    sample_labelled_documents,
)
from barlake.llm.logistic import fit_dense, sigmoid
from barlake.llm.vocabulary import Vocabulary, WeightedLabel, count_ngrams, hash_ngrams
from barlake.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from barlake.scratch import temporary_tables

VIEWS = ("content", "page")
# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,",
    b"!?",
    b"\"'():;-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')
METADATA_SLOTS = 64
CALIBRATION_SAMPLE_INTERVAL = 4
PSEUDO_LABEL_WEIGHT = 0.25
L2_PENALTY = 0.01
# Prior log-odds that a text is natural language rather than noise.
LANGUAGE_PRIOR = 20.0

_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in BYTE_CLASSES], float
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample size limits and hyperparameters for co-training.

    ``max_rows`` limits the labelled sample. ``exchanges`` is the number of rounds, each of which samples a pool of
    ``pool_rows`` from all unlabelled documents. A view pseudo-labels the rows whose predicted class has a probability of
    at least ``confidence``. ``max_bytes`` limits the text size of the labelled sample and, separately, of the pools.
    """

    max_rows: int = MAX_TRAINING_ROWS
    max_bytes: int = MAX_TRAINING_BYTES
    exchanges: int = 3
    pool_rows: int = 1000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    Holds the n-gram ``counts``, the weighted labels they were computed from (``votes``), each view's calibrated
    ``weights``, and the ensemble weights and bias (``trust``).
    """

    metadata: Sequence[str]
    counts: np.ndarray
    votes: Mapping[int, WeightedLabel]
    weights: Mapping[str, np.ndarray]
    trust: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents without a shuffle. See :func:`score_quality` for the output columns."""
        features = extract_view_features(docs, self.metadata, self.counts, self.votes)
        margins = features.select(
            "doc_id", "ceiling", *(_margin(self.weights[v], v).alias(v) for v in VIEWS)
        )
        *view_weights, bias = self.trust.tolist()
        ensemble_margin = sum(
            (weight * F.col(view) for weight, view in zip(view_weights, VIEWS)),
            F.lit(bias),
        )
        return margins.select(
            "doc_id",
            _sigmoid(F.least(ensemble_margin, "ceiling")).alias("score"),
            _sigmoid(F.least("content", "ceiling")).alias("content_score"),
            _sigmoid(F.col("page")).alias("page_score"),
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its probabilities of good quality: ``score``, ``content_score``, ``page_score``.

    ``labels`` has ``doc_id`` and a ``label`` that is 1 for good documents. ``metadata`` lists numeric columns (null is
    treated as 0) or categorical columns (null is its own category). Null and empty texts are scored like any other. With
    no labels, all scores are 0.5; with labels from a single class, all scores are biased toward that class.
    """
    return co_train(docs, labels, metadata, settings).score(docs)


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    settings: CoTrainingConfig,
) -> QualityModel:
    """Fit each view on the labelled rows and the other view's pseudo-labels.

    N-gram counting and feature extraction run in Spark. The driver holds only about a hundred values per training row.
    """
    with temporary_tables():
        train_docs = sample_training_rows(
            docs.select("doc_id", "text", *metadata), labels, settings
        )
        label_table = (
            train_docs.select("doc_id", text_hash(), "label")
            .toArrow()
            .sort_by("doc_id")
        )
        text_hashes = label_table["text_hash"].to_numpy()
        y_true = label_table["label"].fill_null(-1).to_numpy()
        rank_in_class = np.where(
            y_true == 1, np.cumsum(y_true == 1), np.cumsum(y_true == 0)
        )
        is_calibration = (y_true >= 0) & (
            rank_in_class % CALIBRATION_SAMPLE_INTERVAL == 2
        )
        pool_ids = np.where(
            y_true < 0, np.cumsum(y_true < 0) % max(settings.exchanges, 1), -1
        )
        y_train = {view: np.where(is_calibration, -1, y_true) for view in VIEWS}

        weighted_labels = None
        for round_index in range(settings.exchanges + 1):
            if weighted_labels != (
                weighted_labels := _build_weighted_labels(
                    text_hashes, y_train["content"], y_true
                )
            ):
                ngram_counts = count_ngrams(train_docs, weighted_labels)
                feature_table = (
                    extract_view_features(
                        train_docs, metadata, ngram_counts, weighted_labels
                    )
                    .toArrow()
                    .sort_by("doc_id")
                )
                features = {view: _to_matrix(feature_table[view]) for view in VIEWS}
            models = {
                view: _fit_view(features[view], y_train[view], y_true) for view in VIEWS
            }
            margins = {
                view: features[view] @ models[view][:-1] + models[view][-1]
                for view in VIEWS
            }
            capped_margins = {
                **margins,
                "content": np.minimum(margins["content"], feature_table["ceiling"]),
            }
            for teacher, student in zip(VIEWS, reversed(VIEWS)):
                is_confident = (pool_ids == round_index) & (
                    sigmoid(abs(capped_margins[teacher])) >= settings.confidence
                )
                y_train[student][is_confident] = (
                    capped_margins[teacher][is_confident] > 0
                )

    for view in VIEWS:
        slope, intercept = _fit_platt_scaling(
            margins[view][is_calibration, None], y_true[is_calibration]
        )
        models[view] = np.append(
            slope * models[view][:-1], slope * models[view][-1] + intercept
        )
        margins[view] = slope * margins[view] + intercept
    ensemble_weights = _fit_platt_scaling(
        np.column_stack([margins[view] for view in VIEWS])[is_calibration],
        y_true[is_calibration],
    )
    return QualityModel(
        metadata, ngram_counts, weighted_labels, models, ensemble_weights
    )


def sample_training_rows(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> DataFrame:
    """Return the union of the labelled sample and all unlabelled pools. Pool rows have a null ``label``."""
    unlabelled_ids = (
        docs.select("doc_id")
        .dropna()
        .join(labels.dropna(subset="label"), "doc_id", "left_anti")
    )
    pool_docs = sample_documents(
        docs,
        unlabelled_ids,
        settings.exchanges * settings.pool_rows,
        settings.max_bytes,
    )
    labelled_docs = sample_labelled_documents(
        docs, labels, settings.max_rows, settings.max_bytes
    )
    return labelled_docs.unionByName(pool_docs, allowMissingColumns=True)


def extract_view_features(
    docs: DataFrame,
    metadata: Sequence[str],
    ngram_counts: np.ndarray,
    weighted_labels: Mapping[int, WeightedLabel],
) -> DataFrame:
    """Return ``doc_id``, a feature array per view, and ``ceiling``, the log-odds that the text is not noise."""
    get_broadcast_state = broadcast_cached_factory(
        docs.sparkSession, lambda: (Vocabulary(ngram_counts), weighted_labels)
    )

    def featurize_batch(text_hashes: pa.Array, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = (
            _extract_text_features(
                text_hashes[rows], texts[rows], *get_broadcast_state()
            )
            for rows in slice_by_bytes(texts)
        )
        return pa.array(
            [row for chunk in chunks for row in chunk], pa.list_(pa.float32())
        )

    text_features = F.arrow_udf(featurize_batch, "array<float>")(text_hash(), "text")
    features = docs.select(
        "doc_id",
        text_features.alias("found"),
        _page_features(docs, metadata).alias("page"),
    )
    content = F.slice("found", 1, F.size("found") - 1)
    max_margin = F.element_at("found", -1) + LANGUAGE_PRIOR
    return features.select(
        "doc_id", content.alias("content"), "page", max_margin.alias("ceiling")
    )


def _page_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Log-scale the numeric columns and hash the categorical columns into a fixed number of indicator features."""
    numeric_columns = [
        name for name in metadata if isinstance(docs.schema[name].dataType, NumericType)
    ]
    hashes = (
        F.hash(F.lit(name), docs[name])
        for name in metadata
        if name not in numeric_columns
    )
    slots = F.array(*(F.pmod(value, F.lit(METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )
    indicators = F.transform(
        F.lit(np.arange(METADATA_SLOTS)),
        lambda slot: F.array_contains(slots, slot).cast("int") / 10,
    )
    scaled = F.array(
        *(
            F.asinh(F.zeroifnull(docs[name].try_cast("long"))) / 10
            for name in numeric_columns
        )
    )
    return F.concat(scaled, indicators).cast("array<float>")


def _extract_text_features(
    text_hashes: pa.Array,
    texts: pa.Array,
    vocabulary: Vocabulary,
    weighted_labels: Mapping[int, WeightedLabel],
) -> np.ndarray:
    words = WordBatch.split(texts, WHITESPACE_SPLIT_TABLE)
    word_ids = np.split(words.vocabulary()[1], words.bounds[1:-1])
    return np.float32(
        [
            [
                *_content_features(text, ids),
                *_layout_features(text),
                *vocabulary.evidence(ngrams, weighted_labels.get(key)),
            ]
            for key, text, ids, ngrams in zip(
                as_list(text_hashes), as_bytes(texts), word_ids, hash_ngrams(texts)
            )
        ]
    )


def _content_features(text: bytes, word_ids: np.ndarray) -> list[float]:
    """Compute features for byte class ratios, word repetition (overall, consecutive, top word) and mean word length."""
    n_bytes = max(len(text), 1)
    n_words = max(len(word_ids), 1)
    byte_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_counts = np.unique(word_ids, return_counts=True)[1]
    repeats = (
        len(word_ids) - len(word_counts),
        np.sum(word_ids[1:] == word_ids[:-1]),
        word_counts.max(initial=1) - 1,
    )
    return [
        *np.sqrt(byte_counts / n_bytes),
        *np.sqrt(np.divide(repeats, n_words)),
        np.log(n_bytes / n_words),
    ]


def _layout_features(text: bytes) -> list[float]:
    """Compute features for text length, line count, line lengths and the fraction of lines that end mid-sentence."""
    lines = text.split(b"\n")
    n_terminated = sum(line.rstrip().endswith(SENTENCE_TERMINATORS) for line in lines)
    sizes = (len(text), len(lines), max(map(len, lines)), min(map(len, lines)))
    return [*np.log1p(sizes) / 4, np.sqrt(1 - n_terminated / len(lines))]


def _build_weighted_labels(
    text_hashes: np.ndarray, y_train: np.ndarray, y_true: np.ndarray
) -> dict[int, WeightedLabel]:
    weights = np.where(y_true < 0, PSEUDO_LABEL_WEIGHT, 1.0)
    return {
        int(text_hashes[row]): (int(y_train[row]), float(weights[row]))
        for row in np.flatnonzero(y_train >= 0)
    }


def _fit_view(
    features: np.ndarray, y_train: np.ndarray, y_true: np.ndarray
) -> np.ndarray:
    """Fit one view's classifier, keeping the total weight of pseudo-labels below that of the ground-truth labels."""
    is_ground_truth = y_true[y_train >= 0] >= 0
    pseudo_weight = PSEUDO_LABEL_WEIGHT * min(
        1, is_ground_truth.sum() / max((~is_ground_truth).sum(), 1)
    )
    return fit_dense(
        features[y_train >= 0],
        y_train[y_train >= 0],
        np.where(is_ground_truth, 1, pseudo_weight),
        L2_PENALTY,
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with smoothed targets to avoid overconfidence on small, perfectly separable samples."""
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_dense(margins, targets, np.ones(len(labels)), L2_PENALTY)


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    values = rows.combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def _margin(model: np.ndarray, view: str) -> Column:
    products = F.transform(F.lit(model[:-1]), lambda weight, i: weight * F.col(view)[i])
    return F.aggregate(products, F.lit(float(model[-1])), lambda acc, x: acc + x)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
