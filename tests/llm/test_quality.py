"""Test the co-trained quality classifier. All texts, including the low-quality ones, are synthetic."""

import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm.labels import sample_labelled_documents
from barlake.llm.logistic import fit_dense, fit_nonnegative, sigmoid
from barlake.llm.quality import (
    CoTrainingConfig,
    co_train,
    extract_view_features,
    score_quality,
)
from barlake.llm.tables import read_table, read_training_labels
from barlake.llm.vocabulary import N_NGRAM_TYPES, N_BUCKETS, hash_ngrams
from tests.llm.support import LABEL_SCHEMA, SCHEMAS, documents, prose
from tests.support import assert_same_rows, data_folder, make_df, collect_sorted_rows


def junk(seed):
    words = prose(seed).split(" ")
    return " ".join(word.upper() if seed % 2 else f"$$${word}" for word in words)


def test_co_training_generalizes_page_view_to_unlabelled_sources(spark):
    sources = {"good": prose, "bad": junk, "new good": prose, "new bad": junk}
    rows = [
        (n, make_text(n), "en", name)
        for k, (name, make_text) in enumerate(sources.items())
        for n in range(k, 1200, 5)
    ]
    docs = make_df(spark, SCHEMAS["documents"], rows)
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(row[0], int(row[3] == "good")) for row in rows if "new" not in row[3]],
    )

    def compute_mean_scores(exchanges):
        scores = score_quality(
            docs, labels, settings=CoTrainingConfig(exchanges=exchanges)
        ).join(docs, "doc_id")
        return {
            name: values
            for name, *values in scores.groupBy("source")
            .avg("score", "page_score")
            .collect()
        }

    baseline = compute_mean_scores(0)
    co_trained = compute_mean_scores(2)
    assert baseline["new good"][1] - baseline["new bad"][1] < 0.6
    assert min(co_trained["new good"]) > 0.9 and max(co_trained["new bad"]) < 0.1


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    rng = random.Random(0)
    words = ["".join(rng.sample("abcdefgh", 8)) for _ in range(300)]
    texts = [
        " ".join(rng.sample(words[:200] if n % 2 else words[100:], 30)) + "."
        for n in range(400)
    ]
    scores = score_quality(
        documents(spark, texts),
        make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)]),
    )
    assert all(
        abs(score - doc_id % 2) < 0.5
        for doc_id, score in collect_sorted_rows(scores, "doc_id", "score")
    )


def test_rejects_gibberish_and_each_view_uses_only_its_own_columns(spark):
    folder = data_folder("sf0.01")
    docs = read_table(spark, folder, "documents")
    labels = read_training_labels(spark, folder, "quality")
    model = co_train(docs, labels, ["source", "lang"], CoTrainingConfig())
    positive_docs = docs.join(labels, "doc_id").filter("label = 1")
    shuffled = "".join(random.Random(1).sample(ascii_lowercase, 26))
    gibberish = F.translate(
        "text", ascii_lowercase + ascii_lowercase.upper(), shuffled + shuffled.upper()
    )
    baseline, text_changed, metadata_changed = (
        np.array(collect_sorted_rows(model.score(positive_docs.withColumns(overrides))))
        for overrides in (
            {},
            {"text": gibberish},
            {"source": F.lit("new"), "lang": F.lit(None).cast("string")},
        )
    )
    assert (
        np.mean(baseline[:, 1] > 0.5) > 0.98
        and np.mean(text_changed[:, 1] < 0.5) > 0.98
    )
    assert (text_changed[:, 3] == baseline[:, 3]).all() and (
        metadata_changed[:, 2] == baseline[:, 2]
    ).all()


def test_scores_match_reference_co_training(spark):
    texts = {n: prose(n, 20) if n % 3 else junk(n)[:150] for n in range(160)}
    labels = {n: int(n % 3 > 0 and n != 5) for n in range(100)}
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(n, text, "en", str(n % 3), len(text)) for n, text in texts.items()],
    )
    static_features = collect_sorted_rows(
        extract_view_features(
            docs,
            ["source", "lang", "n_chars"],
            np.zeros((N_NGRAM_TYPES, 2, N_BUCKETS)),
            {},
        )
    )
    ngrams = [
        [Counter(buckets.tolist()) for buckets in buckets_by_kind]
        for buckets_by_kind in hash_ngrams(pa.array(texts.values()))
    ]
    calibration_ids = [
        n for label in (0, 1) for n in [m for m in labels if labels[m] == label][1::4]
    ]
    training_sets = [
        {n: (label, 1.0) for n, label in labels.items() if n not in calibration_ids}
        for _ in range(2)
    ]

    def compute_log_likelihood(n, kind, label):
        other_examples = [
            (ngrams[m][kind], w)
            for m, (other_label, w) in training_sets[0].items()
            if m != n and other_label == label
        ]
        normalizer = (
            sum(w * counts.total() for counts, w in other_examples) / N_BUCKETS + 0.5
        )
        weighted_counts = Counter()
        for counts, w in other_examples:
            weighted_counts.update(
                {
                    bucket: w * counts[bucket]
                    for bucket in counts.keys() & ngrams[n][kind].keys()
                }
            )
        return sum(
            count * math.log((weighted_counts[bucket] + 0.5) / normalizer)
            for bucket, count in ngrams[n][kind].items()
        )

    def fit_predict_margins(features, examples):
        targets, weights = np.array(list(examples.values())).T
        *coefficients, bias = fit_dense(
            features[list(examples)], targets, weights, 0.01
        )
        return features @ coefficients + bias

    for iteration in range(3):
        log_likelihoods = np.array(
            [
                [
                    [compute_log_likelihood(n, kind, label) for label in (0, 1)]
                    for kind in range(3)
                ]
                for n in texts
            ]
        )
        mean_log_ratios = (log_likelihoods[..., 1] - log_likelihoods[..., 0]) / [
            [counts.total() for counts in counts_by_kind] for counts_by_kind in ngrams
        ]
        views = [
            np.hstack([[row[1][:-3] for row in static_features], mean_log_ratios]),
            np.array([row[2] for row in static_features]),
        ]
        margins, margin_cap = (
            list(map(fit_predict_margins, views, training_sets)),
            log_likelihoods[..., 1].sum(axis=1) + 20,
        )
        for training_set, teacher_margins in zip(
            training_sets, [margins[1], np.minimum(margins[0], margin_cap)]
        ):
            confident_ids = [
                n
                for n in range(100, 160)
                if (n - 99) % 2 == iteration and sigmoid(abs(teacher_margins[n])) >= 0.9
            ]
            training_set.update(
                {n: (int(teacher_margins[n] > 0), 0.25) for n in confident_ids}
            )
    assert min(map(len, training_sets)) > 100

    n_negative, n_positive = np.bincount([labels[n] for n in calibration_ids])
    calibration_set = {
        n: (
            (n_positive + 1) / (n_positive + 2) if labels[n] else 1 / (n_negative + 2),
            1,
        )
        for n in calibration_ids
    }
    content_margins, page_margins = (
        fit_predict_margins(margin[:, None], calibration_set) for margin in margins
    )
    combined_margins = fit_predict_margins(
        np.column_stack([content_margins, page_margins]), calibration_set
    )
    expected = sigmoid(
        np.array(
            [
                np.minimum(combined_margins, margin_cap),
                np.minimum(content_margins, margin_cap),
                page_margins,
            ]
        )
    ).tolist()
    scores = score_quality(
        docs,
        make_df(spark, LABEL_SCHEMA, labels.items()),
        settings=CoTrainingConfig(exchanges=2, confidence=0.9),
    )
    assert_same_rows(scores, zip(texts, *expected), tolerance=1e-3)


def test_scores_are_one_half_without_labels(spark):
    scores = score_quality(
        documents(spark, ["text", None]), make_df(spark, LABEL_SCHEMA, []), metadata=[]
    )
    assert collect_sorted_rows(scores) == [(0, 0.5, 0.5, 0.5), (1, 0.5, 0.5, 0.5)]


def test_single_class_training_predicts_that_class(spark):
    docs = documents(spark, map(prose, range(30)))
    labels = make_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(20)])
    assert (
        score_quality(docs, labels, settings=CoTrainingConfig(exchanges=1))
        .filter("score <= 0.5")
        .isEmpty()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [""] * 100)
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    sample = collect_sorted_rows(
        sample_labelled_documents(docs, labels, 10), "doc_id", "label"
    )
    assert len(sample) == 10 and all(label == doc_id % 2 for doc_id, label in sample)
    assert (
        collect_sorted_rows(
            sample_labelled_documents(docs.repartition(3), labels.repartition(5), 10),
            "doc_id",
            "label",
        )
        == sample
    )


def test_sample_skips_missing_documents_deduplicates_ids_and_respects_byte_limit(spark):
    rows = [(n, letter * 10) for n in range(10) for letter in "bca"] + [
        (10, "x" * 999),
        (11, None),
    ]
    docs = make_df(spark, SCHEMAS["documents"], rows)
    labels = make_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(1000)])
    assert Counter(
        collect_sorted_rows(sample_labelled_documents(docs, labels, 12, 100), "text")
    ) == {("c" * 10,): 10, (None,): 1}
    assert (
        sample_labelled_documents(docs, labels, 12, 45).dropna(subset="text").count()
        == 4
    )


def test_dense_and_nonnegative_fits_recover_known_weights():
    features = np.random.default_rng(0).random((500, 3))
    probabilities = sigmoid(features @ [2.0, 0.0, 1.0] - 1.5)
    rows, columns = np.indices(features.shape).reshape(2, -1)
    sparse_weights = fit_nonnegative(
        rows, columns, features.ravel(), probabilities, np.zeros(4), ridge=1e-6
    )
    for weights in (
        fit_dense(features, probabilities, np.ones(500), ridge=1e-6),
        sparse_weights,
    ):
        assert weights == pytest.approx([2.0, 0.0, 1.0, -1.5], abs=0.01)
