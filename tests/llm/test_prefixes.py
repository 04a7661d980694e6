"""Token counts of prefixes against encoding every prefix anew."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from dayfold.llm import prefixes

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), prefixes.TOKENIZER_FILE)
ODD = [
    "", " ", "\n\n \t", "Hello, WORLD!", "we're they'll I'd o'clock ''s !'s 's'v'x 'relax 'r 'l", "<|endoftext|>", "a!!<|endoftext|>'s<|startoftext|>x",
    "<|ENDOFTEXT|> <|endof", "1234 ½ x²", "été 각ᄀ q̣̇x ́a", "İstanbul ΣΑΣ ß ŒUVRE", "日本語の文章、です。", "a b c\x85d\x1ce​f",
    "👍🏽👨‍👩‍👧 ok", "Å ﬁ क़", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "antidisestablishmentarianism", "----====////", "don't'll've",
]


@pytest.fixture(scope="module")
def source() -> str:
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def encoded(tokenizer: Tokenizer, text: str) -> list[int]:
    return [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]


def test_every_prefix_has_its_exact_count(source):
    rng = random.Random(3)
    letters = "aeiourstnlmdv'' '\n.,!<|>é́ßİ日1２ ̧"
    words = ["the", "ing", "tion", "over", "'re", "un", "str", "ength", "<|endoftext|>", " "]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(300)]
    texts += ["".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(300)]
    tokenizer, counter = Tokenizer.from_str(source), prefixes.PrefixCounter(source)
    assert counter.texts([]).to_pylist() == [] and counter.texts(["", ""]).to_pylist() == [[], []]
    for _ in range(2):  # words are known the second time
        for text, counts in zip(texts, counter.texts(texts).to_pylist(), strict=True):
            assert counts == encoded(tokenizer, text), text


def test_long_words_take_linear_time(source):
    counter, tokenizer = prefixes.PrefixCounter(source), Tokenizer.from_str(source)
    for word in ("ab" * 50_000, "e\u0301" * 50_000, "x" * 100_000):
        began = time.process_time()
        assert counter.texts([word])[0][-1].as_py() == len(tokenizer.encode(word, add_special_tokens=False).ids)
        assert time.process_time() - began < 30


def test_documents_and_budgets(spark, source):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello, world! Hello", "x"), (3, "one two three", "x"), (None, "a", "x")]
    counts = prefixes.prefix_counts(spark.createDataFrame(rows, "doc_id long, text string, counts string"), source)
    got = {(r.doc_id, r.n_bytes, r.all, r.five, r.fit) for r in counts.select(
        "*", prefixes.tokens_of_first(10**6).alias("all"), prefixes.tokens_of_first(5).alias("five"), prefixes.longest_within(2).alias("fit")).collect()}
    assert got == {(1, 0, 0, 0, 0), (2, 0, 0, 0, 0), (3, 19, 5, 1, 7), (3, 13, 3, 2, 8), (None, 1, 1, 1, 1)}
    assert prefixes.prefix_counts(spark.createDataFrame([], "doc_id long, text string"), source).count() == 0
