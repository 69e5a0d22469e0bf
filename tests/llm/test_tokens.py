"""Test BPE encoding and token files against the tokenizers library."""

import json
import struct
import sys
from hashlib import sha256
from itertools import accumulate, batched
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from barlake.llm.bpe import (
    PrefixEncoder,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from barlake.llm.queries import byte_pair_round_trip, token_file_index
from barlake.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from barlake.llm.token_files import (
    LETTERS,
    _make_word_encoder,
    read_token_files,
    write_token_files,
)
from barlake.llm.word_memo import WordTokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    prose,
    read_corpus_texts,
    write_corpus,
)
from tests.support import data_folder, make_df, get_physical_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aaesStΣ  \n\t.,!?'-01é×\u0301\u00a0\u0085\u2029\x1c日😀",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXTS = st.lists(
    st.one_of(
        st.text(),
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def libraries():
    return {
        name: Tokenizer.from_file(get_tokenizer_path(name))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }


@pytest.fixture(scope="module")
def encoder():
    return PrefixEncoder(read_vocabulary(get_tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(params=["odd", "sf0.001"])
def corpus(request, tmp_path):
    if request.param == "odd":
        return write_corpus(
            tmp_path,
            documents=[(5 - 3 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        )
    return data_folder(request.param)


def encode_all(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_prefix_encoder_matches_rank_based_bpe(encoder, libraries, texts):
    assert encoder.encode_all(texts) == encode_all(libraries[BYTE_TOKENIZER], texts)


def test_prefix_encoder_matches_reference_on_all_tokens_and_unicode_planes(
    encoder, libraries
):
    tokenizer = libraries[BYTE_TOKENIZER]
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())],
        skip_special_tokens=False,
    )
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1, 37)]
    texts = [
        *tokens,
        *(
            "".join(f"{chr(code_point)}'s" for code_point in batch)
            for batch in batched(code_points, 100)
        ),
    ]
    assert encoder.encode_all(texts) == encode_all(tokenizer, texts)


def test_tokens_unreachable_by_merges_are_never_emitted(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["a", "aa"],
        ["aa", "aa"],
    ]
    tokens = [
        *(token for token in config["model"]["vocab"] if len(token) == 1),
        *map("".join, merges),
    ]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    (path := tmp_path / "small.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    texts = ["abc", "ababc", *("a" * n for n in range(10))]
    assert PrefixEncoder(read_vocabulary(path)).encode_all(texts) == encode_all(
        Tokenizer.from_file(str(path)), texts
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_word_cache_preserves_token_ids_even_when_capacity_is_exceeded(
    libraries, name, texts
):
    cache = WordTokenCache(lambda words: encode_all(libraries[name], words), capacity=4)
    for _ in range(2):
        assert cache.encode(pa.array(texts, pa.string())).to_pylist() == encode_all(
            libraries[name], texts
        )


def test_encode_decode_round_trip_is_lossless(spark, libraries, corpus):
    texts = read_corpus_texts(corpus)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in zip(
            texts, encode_all(libraries[BYTE_TOKENIZER], texts.values())
        )
    ]
    assert collect_sorted_rows(byte_pair_round_trip(spark, corpus)) == expected


def test_decoding_matches_reference_on_truncated_utf8_and_unknown_ids(spark, libraries):
    tokenizer = libraries[BYTE_TOKENIZER]
    ids = tokenizer.encode("日本😀x").ids
    sequences = [
        *(
            ids[start:stop]
            for start in range(len(ids))
            for stop in (start + 1, start + 2)
        ),
        [50256, 60000, 13],
    ]
    encoded = make_df(
        spark, "n int, ids array<int>", enumerate([*sequences, None, [None, -1, 13]])
    )
    expected = [*tokenizer.decode_batch(sequences, skip_special_tokens=False), "", "."]
    assert collect_sorted_rows(
        decode_documents(encoded, get_tokenizer_path(BYTE_TOKENIZER)), "n", "text"
    ) == list(enumerate(expected))


def test_token_files_store_all_token_ids_in_document_order(
    spark, configure, libraries, corpus
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = read_corpus_texts(corpus)
    sequences = [
        [*ids, 2] for ids in encode_all(libraries[WORD_TOKENIZER], texts.values())
    ]
    starts = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(pack_token_ids(ids)))
        for doc_id, start, ids in zip(texts, starts, sequences)
    ]
    assert collect_sorted_rows(token_file_index(spark, corpus)) == expected


def test_word_split_by_tokenizer_does_not_misalign_adjacent_words(
    spark, libraries, tmp_path
):
    texts = ["first İstanbul", "second third", "third first"]
    write_token_files(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    expected = [
        (n, [*ids, 2])
        for n, ids in enumerate(encode_all(libraries[WORD_TOKENIZER], texts))
    ]
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


def test_word_encoder_matches_full_tokenizer_for_all_letters(libraries):
    tokenizer = libraries[WORD_TOKENIZER]
    words = [
        f" {letter}{suffix}"
        for letter in LETTERS
        for suffix in ("", "s", "Σ", letter, "\u0301")
    ] + ["\n", "it's", LETTERS]
    assert _make_word_encoder(tokenizer)(words).to_pylist() == encode_all(
        tokenizer, words
    )


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    texts = ["First,second\nthird.", "one (two)"]
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixed.json"))
    write_token_files(
        documents(spark, texts),
        str(tmp_path / "out"),
        str(tmp_path / "prefixed.json"),
        end_id=2,
    )
    expected = [(n, [*ids, 2]) for n, ids in enumerate(encode_all(tokenizer, texts))]
    assert (
        collect_sorted_rows(
            read_token_files(spark, str(tmp_path / "out")), "doc_id", "ids"
        )
        == expected
    )


def test_null_and_duplicate_ids_sort_deterministically_and_output_is_not_overwritten(
    spark, tmp_path
):
    docs = make_df(
        spark, SCHEMAS["documents"], [(1, "b"), (1, "a"), (None, "c"), (1, "a")]
    )
    write_token_files(
        docs,
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=9,
        word_by_word=False,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            docs, str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), end_id=9
        )
    expected = [
        (None, 0, 2, [66, 9]),
        (1, 2, 2, [64, 9]),
        (1, 4, 2, [64, 9]),
        (1, 6, 2, [65, 9]),
    ]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected


def test_documents_with_null_ids_are_distributed_across_files_in_order(
    spark, configure, libraries, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [prose(n, 20) for n in range(200)]
    docs = make_df(spark, SCHEMAS["documents"], [(None, text) for text in texts])
    write_token_files(docs, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), end_id=2)
    assert max(orc.ORCFile(file).nrows for file in tmp_path.glob("tokens/*.orc")) < 50
    stored_ids = [
        ids
        for _, ids in collect_sorted_rows(
            read_token_files(spark, str(tmp_path)), "start", "ids"
        )
    ]
    assert stored_ids == [
        [*ids, 2] for ids in encode_all(libraries[WORD_TOKENIZER], sorted(texts))
    ]


def test_orc_files_are_splittable_by_stripe_and_have_row_indexes_and_bloom_filters(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "1")
    docs = documents(spark, (prose(n, 300) for n in range(1000)))
    folder = str(tmp_path)
    replicated_docs = docs.selectExpr(
        "explode(array(doc_id, doc_id + 1000, doc_id + 2000, doc_id + 3000)) AS doc_id",
        "text",
    )
    write_token_files(
        replicated_docs,
        folder,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        stripe_bytes=1 << 16,
    )
    (file,) = tmp_path.glob("tokens/*.orc")
    orc_file = orc.ORCFile(file)
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == 1000

    apache = spark._jvm.org.apache
    conf = spark._jsc.hadoopConfiguration()
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(file)), apache.orc.OrcFile.readerOptions(conf)
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    doc_id_column, ids_column = (
        reader.getSchema().findSubtype(name).getMaximumId()
        for name in ("doc_id", "ids")
    )
    streams = {
        (stream.getKind().name(), stream.getColumn())
        for stream in footer.getStreamsList()
    }
    assert {
        ("ROW_INDEX", doc_id_column),
        ("BLOOM_FILTER_UTF8", doc_id_column),
    } <= streams
    assert footer.getColumns(ids_column).getKind().name() == "DIRECT_V2"

    configure("spark.sql.files.maxPartitionBytes", str(file.stat().st_size // 4))
    tokens_df = read_token_files(spark, folder)
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert "EqualTo(doc_id,2500)" in get_physical_plan(
        tokens_df.filter("doc_id = 2500")
    )
    assert (
        tokens_df.filter("doc_id = 2500").first().ids
        == tokens_df.filter("doc_id = 500").first().ids
    )
