"""Encoding must equal the tokenizers library's and decoding must restore the text."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.bpe import LATIN_WORDS, NOT_LATIN, WORDS, BytePairCodec

TEXTS = [
    "", " ", "Plain words, and more words.", "  two  spaces\n\n\nlines\t", "it's I'LL we'll 'S",
    "naïve café 北京 १२३ ½² 🤷‍♀️", "\x1c a\x1d\x85 b　x​﻿", "a\x00b",
    "<|endoftext|>special<|endoftext|><|endof", "a" * 5000, "ab " * 20_000, None, "Plain words, and more words.",
]


@pytest.fixture(scope="module")
def encoded(spark):
    codec = BytePairCodec(spark)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "id int, text string, ids string")
    out = rows.withColumn("tokens", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("tokens")))
    return {r.id: r for r in out.collect()}


def test_ids_equal_the_tokenizers_library(encoded):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        want = None if text is None else library.encode(text, add_special_tokens=False).ids
        assert encoded[i].tokens == want, ascii(text)[:60]
        assert encoded[i].ids == "kept"


def test_decoding_restores_every_text(encoded):
    assert [encoded[i].back for i in range(len(TEXTS))] == TEXTS


def test_cut_characters_decode_like_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = library.encode("北京🤷", add_special_tokens=False).ids
    cuts = [ids[:k] for k in range(len(ids) + 1)]
    rows = spark.createDataFrame([(k, c) for k, c in enumerate(cuts)], "k int, ids array<int>")
    got = dict(rows.select("k", BytePairCodec(spark).decode(F.col("ids"))).collect())
    assert got == {k: library.decode(c, skip_special_tokens=False) for k, c in enumerate(cuts)}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(BytePairCodec(spark).encode(F.col("text"))).collect() == []


def test_latin_texts_split_alike():
    every = [chr(c) for c in range(0x3000) if not NOT_LATIN.search(chr(c))]
    assert len(every) > 600
    for c in every:
        for text in (c, f"a{c}b", f" {c}{c} 1{c}", f"{c}'s {c}", f"\n{c} \n{c}", f".{c}_"):
            assert LATIN_WORDS.findall(text) == WORDS.findall(text), ascii(text)
