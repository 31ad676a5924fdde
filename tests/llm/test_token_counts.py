"""Test token counts against the tokenizer libraries, and test the token count cache."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import trim

from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    read_table_rows,
    get_tokenizer_path,
)
from tests.support import collect_rows
from tillhouse.llm import queries
from tillhouse.llm.token_counts import Tokenizer, count_tokens

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def load_reference_encoder(tokenizer_name):
    if tokenizer_name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(tokenizer_name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def collect_token_counts(spark, cache_dir, rows, tokenizer_name=PIECES, **options):
    docs = create_documents_df(spark, rows, clashing=["digest", "n_tokens", "content"])
    return Counter(
        collect_rows(
            count_tokens(
                docs,
                Tokenizer.load(get_tokenizer_path(tokenizer_name)),
                str(cache_dir),
                **options
            )
        )
    )


@pytest.mark.parametrize("name", [PIECES, BYTES, "word_bpe_49k.json"])
def test_counts_match_library_with_cold_and_warm_cache(spark, tmp_path, name):
    rows = [*make_edge_case_documents(), (1, "a <|endoftext|> b </s>", "a")]
    encode = load_reference_encoder(name)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, _ in rows
    )
    assert collect_token_counts(spark, tmp_path, rows, name) == expected
    assert collect_token_counts(spark, tmp_path, rows, name) == expected


def test_encodes_only_distinct_cache_misses(spark, tmp_path):
    collect_token_counts(
        spark, tmp_path, make_document_rows(["one", "two", "one", None, ""])
    )
    assert pq.read_table(tmp_path).num_rows == 3
    collect_token_counts(spark, tmp_path, make_document_rows(["two", "three", "three"]))
    assert pq.read_table(tmp_path).num_rows == 4


def test_cache_hit_skips_tokenizer(spark, tmp_path, monkeypatch):
    initial_counts = collect_token_counts(
        spark, tmp_path, make_document_rows(["some words"])
    )
    monkeypatch.delattr(Tokenizer, "counter")
    assert (
        collect_token_counts(spark, tmp_path, make_document_rows(["some words"]))
        == initial_counts
    )


def test_tokenizers_do_not_share_cache_entries(spark, tmp_path):
    rows = make_document_rows(["1234567890"])
    assert collect_token_counts(spark, tmp_path, rows, PIECES) != collect_token_counts(
        spark, tmp_path, rows, BYTES
    )


def test_texts_equal_after_normalization_share_cache_entry(spark, tmp_path):
    counts = collect_token_counts(
        spark, tmp_path, make_document_rows(["word", "  word "]), normalize=trim
    )
    assert counts == Counter([(0, 4, 1), (1, 7, 1)])
    assert pq.read_table(tmp_path).num_rows == 1


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert not collect_token_counts(spark, tmp_path, [])


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="ends in"):
        Tokenizer.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_sample_corpus_matches_reference(spark, small_extract):
    encode = load_reference_encoder(PIECES)
    source_rows = read_table_rows(small_extract, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 4096)
        for doc_id, text in source_rows
    ]
    assert sorted(collect_rows(queries.token_counts(spark, small_extract))) == sorted(
        expected
    )
