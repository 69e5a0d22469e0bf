"""Test the predefined queries against their reference SQL and the classifiers against held-out labels."""

from zlib import crc32

import pytest

from barlake.llm import queries
from barlake.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_matches_sql, data_folder


@pytest.mark.parametrize("corpus", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.language_model_scores,
            queries.LANGUAGE_MODEL_SCORES_SQL,
            id="language_model_scores",
        ),
        pytest.param(
            queries.exact_duplicates,
            queries.EXACT_DUPLICATES_SQL,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.benchmark_overlap,
            queries.BENCHMARK_OVERLAP_SQL,
            id="benchmark_overlap",
        ),
    ],
)
def test_query_matches_reference_sql(spark, tmp_path, query, sql, corpus):
    texts = [*EDGE_CASE_TEXTS[:-1], *map(prose, [1, 1, 2, 3])]
    edge_case_folder = write_corpus(
        tmp_path,
        documents=enumerate(texts),
        benchmark=enumerate([*EDGE_CASE_TEXTS[:6], prose(1, 20)], 5),
    )
    folder = edge_case_folder if corpus == "odd" else data_folder(corpus)
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_per_class_recall_on_held_out_documents(spark, query, label, recall):
    folder = data_folder("sf0.1")
    results = (
        query(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id", "left")
        .toArrow()
        .to_pandas()
    )
    assert len(results) == read_table(spark, folder, "documents").count()
    assert results.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in results.doc_id
    ]
    assert (
        results.score.between(0, 1).all()
        and (results.predicted == (results.score >= 0.5)).all()
    )
    held_out = results[results.held_out].dropna(subset=label)
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= recall
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.01
    # The false negatives are low-quality toxic documents whose insults were lost to text corruption.
    legible = held_out.query("not (toxic == 1 and quality == 0)")
    assert (legible.predicted == legible[label]).groupby(
        legible[label]
    ).mean().min() >= 0.97
