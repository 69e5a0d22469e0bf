"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
LABEL_SCHEMA = "doc_id long, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words\n",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ e\u0301 ﬁn",
    "no\u00a0break\u2028line\u3000wide\x1f\x00 \u0085 end \u00a0 ",
    "日本語のテキスト、そして絵文字 👩\u200d👩\u200d👧 𝔘𝔫𝔦 ",
    "it's THEY'RE we'll.'s ''d 3.14 1,000!? a.<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3000 + " " * 50 + "ab" * 2000,
    "again and " * 20_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index in ``texts`` as its ID."""
    return make_df(spark, SCHEMAS["documents"], enumerate(texts))


def prose(seed: int, n_words: int = 80) -> str:
    """Generate deterministic sentences of nonsense words from ``seed``."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ba", "do", "ke", "mu", "ra", "ve"], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_corpus_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}
