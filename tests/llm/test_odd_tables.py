"""Test edge cases common to all operators: nulls, duplicate rows, conflicting column names and empty tables."""

import pytest
from pyspark.sql import functions as F

from barlake.llm.bpe import encode_and_decode, encode_documents
from barlake.llm.decontamination import drop_contaminated, find_contamination
from barlake.llm.exact_backoff import exact_backoff_scores
from barlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barlake.llm.language_model import stupid_backoff_scores
from barlake.llm.pii import find_personal_data, redact
from barlake.llm.quality import CoTrainingConfig, score_quality
from barlake.llm.simhash import drop_near_duplicates, find_near_duplicates
from barlake.llm.substring_dedup import remove_repeated_substrings
from barlake.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from barlake.scratch import scratch_folder
from tests.llm.support import LABEL_SCHEMA, EDGE_CASE_TEXTS, SCHEMAS, prose
from tests.support import make_df, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "block component_id content digest fingerprint found hash id ids keep_id label n_words offset order passage row "
    "salt score shard spans text_hash with.dot id_bytes anchor opening kept page ceiling"
).split()
BENCHMARK_ITEM = prose(1, 20)
# All documents, including the insult, are synthetic.
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (None, prose(2)),
    (None, BENCHMARK_ITEM),
    (None, "you idiot"),
    (7, prose(3), "en", "web", 5),
    (7, prose(3), "en", "web", 5),
    (8, prose(3).upper()),
]


def labels(docs):
    return make_df(
        docs.sparkSession,
        LABEL_SCHEMA,
        [(7, 1), (7, 0), (8, None), (None, 1), (100, 0), (103, 0), (999, 1)],
    )


def benchmark(docs):
    return make_df(
        docs.sparkSession,
        SCHEMAS["benchmark"],
        [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None), (3, "?!")],
    )


def token_files(docs):
    folder = scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, get_tokenizer_path(WORD_TOKENIZER), end_id=2)
    return read_token_files(docs.sparkSession, folder)


REPORTS = {
    "language_model": stupid_backoff_scores,
    "exact_backoff": exact_backoff_scores,
    "exact_dedup": find_exact_duplicates,
    "toxicity": lambda docs: score_toxicity(docs, learn_lexicon(docs, labels(docs))),
    "simhash": find_near_duplicates,
    "token_files": token_files,
    "quality": lambda docs: score_quality(
        docs, labels(docs), settings=CoTrainingConfig(exchanges=1)
    ),
    "pii": find_personal_data,
    "bpe": lambda docs: encode_documents(docs, get_tokenizer_path(BYTE_TOKENIZER)),
    "bpe_round_trip": lambda docs: encode_and_decode(
        docs, get_tokenizer_path(BYTE_TOKENIZER)
    ),
    "redaction": lambda docs: docs.select("doc_id", redact("text").alias("text")),
    "substring_dedup": remove_repeated_substrings,
    "decontamination": lambda docs: find_contamination(docs, benchmark(docs)),
}
FILTERS = {
    "toxicity": (drop_toxic, [(None, "you idiot")]),
    "exact_dedup": (drop_exact_duplicates, [(7, prose(3)), (7, prose(3)), (100, None)]),
    "simhash": (
        drop_near_duplicates,
        [(8, prose(3).upper()), (101, ""), (102, EDGE_CASE_TEXTS[2])],
    ),
    "decontamination": (
        lambda docs: drop_contaminated(docs, benchmark(docs)),
        [(None, BENCHMARK_ITEM)],
    ),
}


@pytest.fixture
def docs(spark):
    return make_df(spark, SCHEMAS["documents"], ROWS).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row_and_handles_empty_input(docs, name):
    report = REPORTS[name](docs).toArrow()
    empty_report = REPORTS[name](docs.limit(0)).toArrow()
    assert collect_sorted_rows(report, "doc_id") == collect_sorted_rows(docs, "doc_id")
    assert not any(
        value in CONFLICTING_COLUMNS
        for row in report.to_pylist()
        for value in row.values()
    )
    assert (len(empty_report), empty_report.schema.names) == (0, report.schema.names)


@pytest.mark.parametrize("name", FILTERS)
def test_filter_drops_only_expected_rows_and_preserves_columns(docs, name):
    apply_filter, dropped_rows = FILTERS[name]
    filtered_docs = apply_filter(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_docs) == [
        row for row in collect_sorted_rows(docs) if row[:2] not in dropped_rows
    ]
    assert apply_filter(docs.limit(0)).isEmpty()
