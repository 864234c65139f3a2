"""Token counts by the compiled transducer against the tokenizer's library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from supplyscore.llm import token_counts
from supplyscore.llm.token_transducer import Transducer
from supplyscore.llm.tokens import read_definition

# Contractions, digits, control strings, white space of other scripts, and text without spaces.
TEXTS = [
    "", "  ", "I'm sure they'll've 'em 'sun ''s 're 'rest 'll 'lx 'v 'r' don't''t", "'RE 'Ve 'r'e 'rre 've's",
    "a" * 3000, "ab" * 2000, "aaaaaaabbbbaaaaaa" * 50, "12345 ½ ²³ x²", "İstanbul ΣΑΣ é ́ äb Hawaiʻi nº", "中文没有空格的句子,日本語。",
    "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "🙂🙂👩‍👩‍👧 !!! ...'s ...' 's", "\x00\x1c\x1d a\x1cb\x85c d　e",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_texts(n, seed):
    r = random.Random(seed)
    alphabets = ["etaoin ", "abcdefghijklmnopqrstuvwxyz '", "aA.'s re1 é<|", "éèüßñ ", "́e中a "]
    return ["".join(r.choices(r.choice(alphabets), k=r.randrange(60))) for _ in range(n)]


def test_counts_equal_the_library(path):
    library, machine = Tokenizer.from_file(path), Transducer(read_definition(path))
    for text in TEXTS + random_texts(4000, 1):
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_other_word_patterns_are_refused():
    with pytest.raises(ValueError):
        Transducer(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_long_texts_are_counted_in_chunks(spark, path, chunk):
    library = Tokenizer.from_file(path)
    texts = [None, *TEXTS, *random_texts(200, 2)]
    rows = [(i, text, 5, "x") for i, text in enumerate(texts)] + [(None, "a b", 5, "x"), (3, "again and again", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int, place string")
    got = [tuple(r) for r in token_counts.count_tokens(docs, path, chunk=chunk).collect()]
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
