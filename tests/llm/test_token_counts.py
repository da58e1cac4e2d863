import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, random_text, create_df
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.tokenizing import Encoder, TokenizerFile
from tickerloom.sinks.table import Table

FRAGMENTS = [
    *" \n\t\r.,'!aZ9éßΣİ界😀\xa0\x85\u0301\u2003\u3000\x00\x1c",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "...",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ),
]


def library(filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_file = TokenizerFile.load(name)
    encoder = Encoder(tokenizer_file)
    reference_encode = library(name)
    assert tokenizer_file.keeps_words_apart() == name.endswith(".json")

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [list(ids) for ids in np.split(token_ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )

    check_encoding()


def test_counts_match_reference_and_cache_stores_only_distinct_misses(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    tokenizer_name = "byte_bpe_50k.json"
    tokenizer = TokenizerFile.load(tokenizer_name)
    encode = library(tokenizer_name)
    initial_rows = [
        *EDGE_CASE_ROWS,
        (1, "twice"),
        (1, "twice"),
        (2, random_text(random.Random(1), 60_000)),
    ]
    for rows in (
        initial_rows,
        [*initial_rows, (3, "twice"), (4, "twice "), (1, "new")],
    ):
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        ]
        assert to_multiset(
            count_tokens(create_df(spark, rows), tokenizer, cache_path)
        ) == to_multiset(expected)
        assert Table.open(spark, cache_path).read().count() == len(
            {text or "" for _, text in rows}
        )


def test_cache_hits_skip_encoding_and_are_keyed_by_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    docs_df = create_df(spark, [(1, "Some Text")])
    tokenizer, other_tokenizer = map(
        TokenizerFile.load, ["byte_bpe_50k.json", "word_bpe_49k.json"]
    )
    count_tokens(docs_df, tokenizer, cache_path, F.lower)
    cache_table = Table.open(spark, cache_path)
    cache_table.replace(cache_table.read().withColumn("n_tokens", F.expr("-1L")))
    assert (
        count_tokens(
            create_df(spark, [(2, "SOME text")]), tokenizer, cache_path, F.lower
        ).head()[2]
        == -1
    )
    assert (
        count_tokens(docs_df, other_tokenizer, cache_path, F.lower).head().n_tokens == 2
    )


def test_handles_empty_input(spark, tmp_path):
    tokenizer = TokenizerFile.load("byte_bpe_50k.json")
    assert (
        count_tokens(create_df(spark, []), tokenizer, str(tmp_path / "cache")).collect()
        == []
    )
