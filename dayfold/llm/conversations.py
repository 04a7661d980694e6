"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or alternates user and assistant, with at most
one system message before them.  Blank and repeated messages have to go, and a
text that breaks off is dear to keep.  The edits and their letters:

    K  keep a message     0     D  delete it                              2
    R  change its role    1     I  insert an empty user/assistant message 5

A kept message that breaks off costs 5 more.  Of equally cheap repairs the one
whose letters come first in the alphabet is taken.

Each message becomes one letter for its role and first fault.  Re-Pair rules
replace the most frequent pairs of letters, over all conversations.  What a
piece of a conversation costs between any two states of the pattern is a small
matrix under (min, +), whose entries carry their edits as ropes.  Each rule's
matrix is the product of its two parts', computed once and used wherever the
rule occurs; a conversation multiplies the few symbols that are left of it.

A missing role or text counts as one space.  Messages are ordered by turn,
missing turns first, then by role and by a digest of the text, so results don't
depend on the order of the rows.  Messages without conv_id form one
conversation.  Other columns are ignored.  A conversation's messages are
streamed in order by one task, which holds one byte for each of them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfold.session import cut_lineage

#: What counts as white space.
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5

#: States of the pattern (s?(ua)+)?: nothing yet, after system, after user, after assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


class Rope:
    """A text made of two others, so that long texts are joined and compared without copying them."""

    __slots__ = ("size", "code", "shift", "parts")
    _BASE, _PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self, parts: str | tuple[Rope, Rope]):
        self.parts = parts
        if isinstance(parts, str):
            self.size, self.code, self.shift = 1, ord(parts), self._BASE
        else:
            a, b = parts
            self.size, self.shift = a.size + b.size, a.shift * b.shift % self._PRIME
            self.code = (a.code * b.shift + b.code) % self._PRIME

    def letters(self) -> Iterator[str]:
        todo = [self]
        while todo:
            parts = todo.pop().parts
            if isinstance(parts, str):
                yield parts
            else:
                todo += reversed(parts)


def _join(a: Rope | None, b: Rope | None) -> Rope | None:
    return b if a is None else a if b is None else Rope((a, b))


def _before(a: Rope | None, b: Rope | None) -> bool:
    """Whether ``a`` comes first in the alphabet; equal parts are passed over by their hashes."""
    left, right = [a] if a else [], [b] if b else []
    while left and right:
        x, y = left.pop(), right.pop()
        if x.size == y.size and x.code == y.code:
            continue
        if x.size == y.size == 1:
            return x.parts < y.parts
        if x.size >= y.size:
            left += reversed(x.parts)
            right.append(y)
        else:
            left.append(x)
            right += reversed(y.parts)
    return bool(right)


#: From one state to each other: the least cost and its edits.
Row = dict[int, tuple[int, "Rope | None"]]


def _offer(row: Row, state: int, cost: int, edits: Rope | None) -> None:
    known = row.get(state)
    if known is None or cost < known[0] or cost == known[0] and _before(edits, known[1]):
        row[state] = (cost, edits)


def _through(row: Row, matrix: list[Row]) -> Row:
    out: Row = {}
    for middle, (cost, edits) in row.items():
        for state, (more, then) in matrix[middle].items():
            _offer(out, state, cost + more, _join(edits, then))
    return out


def _inserts() -> list[Row]:
    """Any number of insertions."""
    matrix: list[Row] = []
    for start in _STATES:
        row: Row = {start: (0, None)}
        state, cost, edits = _NEXT[start], INSERT, Rope("I")
        while state not in row:
            row[state] = (cost, edits)
            state, cost, edits = _NEXT[state], cost + INSERT, _join(edits, Rope("I"))
        matrix.append(row)
    return matrix


def _message(letter: str) -> list[Row]:
    """What may be done to one message; its letter is as in ``letter_of``."""
    matrix: list[Row] = []
    for start in _STATES:
        row: Row = {start: (DELETE, Rope("D"))}
        if letter not in "bd":
            more = BROKEN_OFF if letter.isupper() else 0
            role = _INITIALS.get(letter.lower())
            if role == _NEXT[start] or role == _SYSTEM and start == _NOTHING:
                _offer(row, role, more, Rope("K"))
            _offer(row, _NEXT[start], REROLE + more, Rope("R"))
        matrix.append(row)
    return matrix


#: Letters of messages: blank, repeated, and those with a role's initial, in upper case if they break off.
LETTERS = "bdsuaoSUAO"


def letter_of(role: Column, trimmed: Column, repeated: Column) -> Column:
    """A message's letter, from its role, its text without white space at the end, and whether it repeats another."""
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("o")
    whole = F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    return F.when(trimmed == "", "b").when(repeated, "d").when(whole, initial).otherwise(F.upper(initial))


class Repairs:
    """The cheapest repairs of sequences of letters, by the matrices of rules."""

    #: Results of short sequences that are kept, as conversations often have the same.
    KEPT, SHORT = 100_000, 64

    def __init__(self, rules: tuple[str, ...]):
        self.rules = [(pair, symbol_of(k)) for k, pair in enumerate(rules)]
        self.inserts = _inserts()
        self.of = {x: [_through(row, _message(x)) for row in self.inserts] for x in LETTERS}
        for pair, symbol in self.rules:
            self.of[symbol] = [_through(row, self.of[pair[1]]) for row in self.of[pair[0]]]
        self.known: dict[str, tuple[int, str]] = {}

    def cheapest(self, letters: str) -> tuple[int, str]:
        """Cost and edits."""
        found = self.known.get(letters)
        if found is None:
            row: Row = {_NOTHING: (0, None)}
            for symbol in shorten(letters, self.rules):
                row = _through(row, self.of[symbol])
            ends: Row = {}
            for state, (cost, edits) in _through(row, self.inserts).items():
                if state in (_NOTHING, _ASSISTANT):
                    _offer(ends, 0, cost, edits)
            cost, edits = ends[0]
            found = (cost, "".join(edits.letters()) if edits else "")
            if len(letters) <= self.SHORT and len(self.known) < self.KEPT:
                self.known[letters] = found
        return found


@lru_cache(maxsize=4)
def _repairs(rules: tuple[str, ...]) -> Repairs:
    return Repairs(rules)


def symbol_of(rule: int) -> str:
    """The character that stands for a rule."""
    return chr(0x100 + rule)


def shorten(letters: str, rules: list[tuple[str, str]]) -> str:
    for pair, symbol in rules:
        letters = letters.replace(pair, symbol)
    return letters


def frequent_pairs(sequences: DataFrame, rounds: int = 5, per_round: int = 8) -> tuple[str, ...]:
    """Re-Pair rules for the column ``letters``, each a pair of letters or earlier rules' symbols.

    Pairs are counted over all sequences.  Each round takes the most frequent
    ones that share no symbol, so that none changes another's count.  The
    driver sees one row for each pair of symbols, of which there are few.
    """
    distinct = sequences.groupBy("letters").count()
    rules: list[str] = []
    for _ in range(rounds):
        known = [(pair, symbol_of(k)) for k, pair in enumerate(rules)]

        def count(batches: Iterator[pa.RecordBatch], known: list[tuple[str, str]] = known) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for letters, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    left = shorten(letters, known)
                    for pair, n in Counter(map("".join, zip(left, left[1:], strict=False))).items():
                        found[pair] += n * times
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             names=["pair", "n"])

        counts = distinct.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        used: set[str] = set()
        before = len(rules)
        for pair, n in sorted(counts.collect(), key=lambda r: (-r.n, r.pair)):
            if n > 1 and not used & set(pair) and len(rules) < before + per_round:
                rules.append(pair)
                used |= set(pair)
        if len(rules) == before:
            break
    return tuple(rules)


def _ordered(messages: DataFrame) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    return messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of messages that come in order."""
    names = ["conv_id", "letters", "gaps", "illegal"]
    done: list[tuple] = []
    letters, conv, first, last, turns, illegal, role = bytearray(), None, None, None, 0, 0, ""

    def close() -> None:
        if letters:
            done.append((conv, letters.decode(), 0 if first is None else last - first + 1 - turns, illegal))

    def rows() -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)], names=names)

    for batch in batches:
        for c, turn, initial, letter in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "initial", "letter")), strict=True):
            if c != conv or not letters:
                close()
                letters, conv, first, last, turns, illegal = bytearray(), c, None, None, 0, 0
            elif role + initial not in ("su", "ua", "au"):
                illegal += 1
            letters += letter.encode()
            role = initial
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        if done:
            yield rows()
            done.clear()
    close()
    if done:
        yield rows()


def plan_repairs(messages: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation of ``messages``.

    ``gaps`` counts missing turn numbers between the first and the last one,
    ``illegal`` neighbours whose roles may not follow each other.  ``blank``,
    ``duplicate`` and ``truncated`` count the messages by their first fault: no
    text, the same role and text as an earlier message, or no ``.``, ``!`` or
    ``?`` at the end.  ``audit`` has the letters of the cheapest edits.

    Texts stay where they are read; only their digests are shuffled.
    """
    rows = _ordered(messages)
    narrow = rows.select("conv_id", "turn", "role", F.rtrim("text", F.lit(SPACE)).alias("trimmed"), F.unhex(F.md5("text")).alias("digest"))
    ending = F.when(F.col("trimmed") == "", "").otherwise(F.right("trimmed", F.lit(1)))
    narrow = narrow.withColumn("trimmed", ending).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    lettered = narrow.select("*", earlier.alias("repeated")).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "digest"
    ).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
             letter_of(F.col("role"), F.col("trimmed"), F.col("repeated")).alias("letter"))
    sequences = cut_lineage(lettered.mapInArrow(_sequences, "conv_id long, letters string, gaps long, illegal long"))
    rules = frequent_pairs(sequences)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_repairs(rules).cheapest(x) for x in batch.column("letters").to_pylist()]
            yield batch.append_column("cost", pa.array([c for c, _ in found], pa.int64())).append_column(
                "audit", pa.array([a for _, a in found], pa.string()))

    def times(pattern: str) -> Column:
        return F.length(F.regexp_replace("letters", f"[^{pattern}]", "")).cast("long")

    return sequences.mapInArrow(solve, "conv_id long, letters string, gaps long, illegal long, cost long, audit string").select(
        "conv_id", "gaps", times("b").alias("blank"), times("d").alias("duplicate"), times("SUAO").alias("truncated"),
        "illegal", "cost", "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its messages."""
    kinds = {"conv_id": pa.int64(), "position": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
    out: list[tuple] = []
    conv, audit, at, made, system = None, "", 0, 0, 0

    def put(turn: int | None, role: str, text: str, edit: str) -> None:
        nonlocal made
        own = role if edit == "K" else ("user", "assistant")[(made - system) % 2]
        out.append((conv, made, turn, own, text, edit))
        made += 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            put(None, "", "", "I")
            at += 1

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds.values(), strict=True)], names=list(kinds))

    for batch in batches:
        columns = (batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text"))
        for c, turn, role, text in zip(*columns, strict=True):
            if role is None:  # the next conversation's audit
                insert()
                conv, audit, at, made = c, text, 0, 0
                system = (len(audit) - audit.count("D")) % 2
                continue
            insert()
            if audit[at] != "D":
                put(turn, role, text, audit[at])
            at += 1
        if out:
            yield rows()
            out.clear()
    insert()
    if out:
        yield rows()


EDITED = "conv_id long, position long, turn long, role string, text string, edit string"


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages after the edits that ``plan_repairs`` found for them.

    ``position`` counts from 0, ``edit`` is K, R or I.  Inserted messages have
    no turn.  Each conversation lies in one partition, in order.
    """
    audits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _ordered(messages).withColumn("digest", F.unhex(F.md5("text")))
    return audits.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("role").isNotNull(), F.col("turn").asc_nulls_first(), "role", "digest"
    ).select("conv_id", "turn", "role", "text").mapInArrow(_edited, EDITED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, begun, digest = None, False, hashlib.sha256()
    done: list[tuple] = []
    for batch in batches:
        for c, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text")), strict=True):
            if begun and c == conv:
                digest.update(b"\n")
            else:
                if begun:
                    done.append((conv, digest.hexdigest()))
                conv, begun, digest = c, True, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
    if begun:
        done.append((conv, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                         names=["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the result of ``repaired_messages``: the SHA-256 of its ``role:text`` lines."""
    return repaired.mapInArrow(_digests, "conv_id long, repaired_sha256 string")
