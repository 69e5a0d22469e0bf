"""Pipeline tests on a corpus with one case targeting each stage. All texts, including the insults, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barlake.llm.tables import BYTE_TOKENIZER, read_table, get_tokenizer_path
from barlake.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.support import prose, write_corpus
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = prose(500, 30)
TEXTS = {
    **{n: prose(n) for n in range(100)},
    **{n: f"{prose(n)} You zorgling, you zorgster." for n in range(100, 120)},
    200: prose(0).upper(),
    201: prose(600, 2000),
    202: f"{prose(600, 2000)} Ba.",
    203: f"{prose(601)} {BENCHMARK_ITEM}",
    204: f"{prose(602, 1000)} {BENCHMARK_ITEM}",
    205: None,
    206: "",
}
DROPPED_IDS_BY_STAGE = [set(range(100, 120)), {0, 205}, {202}, {203}, set()]


@pytest.fixture
def folder(tmp_path):
    labels = [(n, 1, int(n >= 100)) for n in range(115)]
    return write_corpus(
        tmp_path,
        documents=TEXTS.items(),
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, folder):
    docs = read_table(spark, folder, "documents")
    for (_, stage), dropped_ids in zip(STAGES[:-1], DROPPED_IDS_BY_STAGE):
        expected = [
            row for row in collect_sorted_rows(docs) if row[0] not in dropped_ids
        ]
        docs = materialize(stage(spark, docs, folder))
        assert collect_sorted_rows(docs) == expected


def test_encodes_retained_documents(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    retained_ids = sorted(TEXTS.keys() - set().union(*DROPPED_IDS_BY_STAGE))
    assert collect_sorted_rows(run(spark, folder), "doc_id", "ids") == [
        (n, tokenizer.encode(TEXTS[n]).ids) for n in retained_ids
    ]


def test_handles_duplicate_rows_null_ids_long_text_and_conflicting_columns(
    spark, tmp_path
):
    retained_rows = [(None, prose(1)), (1, prose(2, 60_000)), (2, prose(3)), (3, None)]
    dropped_rows = [
        (None, "you idiot"),
        (None, BENCHMARK_ITEM),
        (None, prose(3)),
        retained_rows[2],
    ]
    folder = write_corpus(
        tmp_path,
        documents=retained_rows + dropped_rows,
        benchmark=[(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None)],
    )
    table = pq.read_table(tmp_path / "documents.parquet")
    for name in (
        "ids",
        "id_bytes",
        "digest",
        "fingerprint",
        "label",
        "text_hash",
        "salt",
    ):
        table = table.append_column(name, pa.repeat(name, len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    assert collect_sorted_rows(run(spark, folder), "doc_id", "ids") == [
        (n, tokenizer.encode(text or "").ids) for n, text in retained_rows
    ]


def test_empty_tables_produce_empty_result(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).isEmpty()
