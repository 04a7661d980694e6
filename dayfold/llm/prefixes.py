"""Exact token counts of every prefix of a text, for tokenizers of words with ends.

With a count stored for each prefix, questions such as "how many tokens are the
first 2,000 characters" or "how much of the text fits into 512 tokens" need no
tokenizer any more.

The counts come from dynamic programming over prefixes.  Byte-pair encoding is
unique: the encoding of a prefix is the encoding of a shorter prefix and one last
token, and that token is the only one that may stand beside the shorter
prefix's own last token.  So each character costs a few look-ups, however long
the word is.  Words are worked on in alphabetical order, so that they share what
their common beginnings cost, and are remembered for later texts.

A tokenizer file of the ``tokenizers`` library supplies the normalisation, the
classes of characters, the vocabulary and the merges.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dayfold.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words with a space or line end before them; no token reaches across.
_UNITS = re.compile(r"[ \n\t\r]?[^ \n\t\r]+|[ \n\t\r]")
#: Endings that the split pattern parts from their words.
_SHORT_ENDINGS, _LONG_ENDINGS = frozenset("stmd"), frozenset(["re", "ve", "ll"])


class Merges:
    """Which tokens may stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], end: str):
        self.ranks = {tuple(pair): k for k, pair in enumerate(merges)}
        self.end = end
        self.beside: dict[tuple[str | None, str], bool] = {}
        # The token for each text that is one; empty for a text that only ends one.
        self.inner: dict[str, str] = {}
        self.last: dict[str, str] = {}
        for token in vocabulary:
            known, text = (self.last, token.removesuffix(end)) if token.endswith(end) else (self.inner, token)
            for k in range(1, len(text)):
                known.setdefault(text[k:], "")
            known[text] = token
        self.longest = max(map(len, (*self.inner, *self.last)))

    def _symbols(self, token: str) -> list[str]:
        text = token.removesuffix(self.end)
        return [*text[:-1], text[-1] + token[len(text) :]]

    def fit(self, a: str | None, b: str) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when their text is encoded; None is the beginning of a word."""
        found = self.beside.get((a, b))
        if found is None:
            parts = (self._symbols(a) if a else []) + self._symbols(b)
            while len(parts) > 1:
                rank, k = min((self.ranks.get((x, y), len(self.ranks)), k) for k, (x, y) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == len(self.ranks):
                    break
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            found = self.beside[a, b] = parts == ([a, b] if a else [b])
        return found


class PrefixCounter:
    """Token counts of all prefixes of words.

    The state after each character stays on a stack, so a prefix can be taken up again.
    """

    #: Words that are remembered at a time.
    KEPT = 1_000_000

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        content = json.loads(source)
        model = content["model"]
        self.merges = Merges(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]], model["end_of_word_suffix"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        self.endings = {e: len(self.tokenizer.encode(f"'{e}", add_special_tokens=False).ids) for e in _SHORT_ENDINGS | _LONG_ENDINGS}
        self.characters: dict[str, tuple[str, str]] = {}
        self.plain: dict[str, str] = {}
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.begins, self.sizes, self.counts = array("q"), array("q"), array("i")

    def normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text)

    def character(self, c: str) -> tuple[str, str]:
        """Class (letter, number, space or other) and symbols of a normalised character."""
        found = self.characters.get(c)
        if found is None:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            own = split(c)
            kind = " " if not own else "L" if len(split(f"a{c}")) == 1 else "N" if len(split(c + c)) == 2 else "O"
            found = self.characters[c] = kind, own[0][0] if own else ""
        return found

    def restart(self) -> None:
        self.text: list[str] = []
        #: After each character: tokens so far, those before the last word part, its class, and its first character and symbol.
        self.states = [(0, 0, " ", 0, 0)]
        #: After each symbol, once it is needed: the last token of an encoding that goes on, and its number of tokens.
        self.symbols: list[str] = []
        self.tokens: list[tuple[str, int] | None] = [None]
        self.ends = [0]

    def cut(self, size: int) -> None:
        """Go back to the first ``size`` characters."""
        if size < len(self.text):
            del self.text[size:], self.states[size + 1 :], self.ends[size + 1 :]
            del self.symbols[self.ends[-1] :], self.tokens[self.ends[-1] + 1 :]

    def close(self, tokens: int) -> None:
        """End the word part here, with so many tokens in all."""
        at = len(self.symbols)
        self.states.append((tokens, tokens, " ", len(self.text), at))
        self.ends.append(at)

    def push(self, c: str) -> None:
        states, at = self.states, len(self.text)
        total, before, kind, first, begin = states[-1]
        now, symbols = self.character(c)
        self.text.append(c)
        if now == " ":
            self.close(total)
            return
        if now == "L" and at:
            # An apostrophe that begins a word part takes certain letters with it.
            if kind == "O" and first == at - 1 and c in _SHORT_ENDINGS and self.text[first] == "'":
                self.close(before + self.endings[c])
                return
            if kind == "L" and first == at - 1 and at > 1 and self.text[at - 2] == "'" and self.text[at - 1] + c in _LONG_ENDINGS:
                _, earlier, other, start, _ = states[-2]
                if other == "O" and start == at - 2:
                    self.close(earlier + self.endings[self.text[at - 1] + c])
                    return
        if now != kind or now == "N":
            before, first, begin = total, at, len(self.symbols)
        elif self.tokens[-1] is None:
            self.tokens[-1] = self.step(begin, self.merges.inner)
        for symbol in symbols[:-1]:
            self.symbols.append(symbol)
            self.tokens.append(self.step(begin, self.merges.inner))
        self.symbols.append(symbols[-1])
        self.tokens.append(None)
        states.append((before + self.step(begin, self.merges.last)[1], before, now, first, begin))
        self.ends.append(len(self.symbols))

    def step(self, begin: int, known: dict[str, str]) -> tuple[str, int]:
        """The last token of the symbols from ``begin`` on, and their number of tokens."""
        end, tokens, merges = len(self.symbols), self.tokens, self.merges
        text = "".join(self.symbols[max(begin, end - merges.longest) :])
        for k in range(1, len(text) + 1):
            token = known.get(text[-k:])
            if token is None:
                break
            if token:
                before, n = tokens[end - k] if end - k > begin else (None, 0)
                fits = merges.beside.get((before, token))
                if merges.fit(before, token) if fits is None else fits:
                    return token, n + 1
        raise ValueError(f"the vocabulary has no tokens for {text!r}")

    def word(self, word: str) -> list[int]:
        """Counts after each character; cheapest if the word before had the same beginning."""
        if word.isascii():
            normal = word.lower()
            odd = "<" in word and self.special.search(word)
        else:
            normal = "".join(map(self.one_by_one, word))
            odd = len(normal) < len(word) or not unicodedata.is_normalized("NFC", word) or self.special.search(word)
        if odd:
            return self.odd_word(word)
        same = 0
        for a, b in zip(normal, self.text, strict=False):
            if a != b:
                break
            same += 1
        self.cut(same)
        for c in normal[same:]:
            self.push(c)
        return [s[0] for s in self.states[1:]]

    def one_by_one(self, c: str) -> str:
        """A character as normalised alone, or nothing if that isn't one character."""
        found = self.plain.get(c)
        if found is None:
            new = self.normalized(c)
            found = self.plain[c] = new if len(new) == 1 else ""
        return found

    def odd_word(self, word: str) -> list[int]:
        """The same for words with special tokens, or whose characters aren't normalised one by one."""
        self.restart()
        ends = {m.end(): m.start() for m in self.special.finditer(word)}
        counts, part, begin = [0], "", 0
        for k, c in enumerate(word, 1):
            if k in ends:
                self.restart()
                self.close(counts[ends[k]] + 1)
                part, begin = "", 1
            else:
                joined = self.normalized(part + c)
                if not unicodedata.combining(c) and joined == self.normalized(part) + self.normalized(c):
                    part, begin, joined = c, len(self.text), self.normalized(c)
                else:  # what has been said about the last characters changes with this one
                    part += c
                    self.cut(begin)
                for new in joined:
                    self.push(new)
            counts.append(self.states[-1][0])
        self.restart()
        return counts[1:]

    def texts(self, texts: list[str]) -> pa.Array:
        """For each text, a list with the count after each character."""
        split = [_UNITS.findall(t) for t in texts]
        if len(self.places) > self.KEPT:
            self.forget()
        places = self.places
        self.restart()
        for unit in sorted({u for units in split for u in units if u not in places}):
            counts = self.word(unit)
            places[unit] = len(places)
            self.begins.append(len(self.counts))
            self.sizes.append(len(counts))
            self.counts.extend(counts)
        found = np.fromiter(map(places.__getitem__, chain.from_iterable(split)), np.int64)
        begins, sizes, counts = np.frombuffer(self.begins, np.int64)[found], np.frombuffer(self.sizes, np.int64)[found], np.frombuffer(self.counts, np.int32)
        ends = np.cumsum(sizes)
        before = np.concatenate([[0], np.cumsum(counts[begins + sizes - 1])])
        firsts = np.cumsum([0, *map(len, split)])
        before = before[:-1] - np.repeat(before[firsts[:-1]], np.diff(firsts))
        each = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
        offsets = np.cumsum([0, *map(len, texts)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts[each] + np.repeat(before, sizes), pa.int32()))


@lru_cache(maxsize=2)
def _counter(source: str) -> PrefixCounter:
    return PrefixCounter(source)


#: Characters of text that are worked on at a time.
_GROUP = 1_000_000


def prefix_counts(docs: DataFrame, source: str) -> DataFrame:
    """(doc_id, n_bytes, counts) for each of ``docs`` (doc_id, text): ``counts[i]`` tokens are in the first i + 1 characters.

    ``source`` is the content of a tokenizer file.  No tokens are added for the
    beginning or end of a text; special tokens inside it count as one.  A NULL
    text is empty, and an empty text has no counts.  Repeated ids are kept, and
    other columns ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("n_bytes").to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(sizes // _GROUP)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(a, b - a)
                counts = _counter(source).texts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), counts], names=["doc_id", "n_bytes", "counts"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, counts array<int>")


def tokens_of_first(characters: int | Column, counts: str | Column = "counts") -> Column:
    """Tokens of a text that is cut after so many characters."""
    known = F.col(counts) if isinstance(counts, str) else counts
    size = F.least(F.lit(characters), F.size(known))
    return F.when(size > 0, F.element_at(known, size)).otherwise(0)


def longest_within(budget: int, counts: str | Column = "counts") -> Column:
    """Characters of the longest beginning of a text that has at most ``budget`` tokens."""
    fitting = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(fitting), F.lit(0))


def token_totals(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        counts = prefix_counts(read_table(spark, folder, "documents"), f.read())
    tokens = tokens_of_first(F.size("counts")).cast("long")
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
