"""Token counts against the tokenizers library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from marquee.llm.bpe import read_vocabulary
from marquee.llm.token_counts import TokenCounter, count_tokens

PARTS = [*"aeiouthsnrdl '''  \n\t.,-!?129AZé北京ß\x1c\x85　ی१½🤷", "<|endoftext|>", "'re", "'ll", " the", "ing", " a b", "...\n\n"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def random_text(rng, parts):
    return "".join(rng.choices(PARTS, k=parts))


def test_counts_equal_the_library(library):
    counter, rng = TokenCounter(read_vocabulary()), random.Random(1)
    texts = ["", " ", "a" * 5000, " \n" * 3000] + [random_text(rng, rng.randint(1, 60)) for _ in range(5000)]
    for text in texts:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), ascii(text)


@pytest.mark.parametrize("chunk, overlap", [(60, 20), (200, 40), (1 << 15, 1 << 8)])
def test_chunks_add_up_to_whole_texts(spark, library, chunk, overlap):
    rng = random.Random(chunk)
    texts = [random_text(rng, n) for n in (1, 15, 40, 120, 500, 2500) for _ in range(40)]
    texts += [None, "", "a" * 3000, "x" * 700 + " y" * 700, "<|endoftext|>" * 60, "-" * 999, " " * 999, "one word " * 12_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts + texts[-3:])] + [(None, texts[-1], "no id"), (0, texts[-1], "again")]
    got = count_tokens(spark.createDataFrame(rows, "id int, text string, code string"), chunk=chunk, overlap=overlap).collect()
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, got), key=key) == sorted((
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows), key=key)


def test_an_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "id long, text string")).collect() == []
