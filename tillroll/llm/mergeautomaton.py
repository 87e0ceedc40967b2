"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens.  Its states say which token came last, and a state has an arc for
exactly those tokens that may follow, so a word's encoding is its only path.  It is compiled
from the merges in their order.  It starts with an arc for every byte at every state.  The
gadget of a merge of ``u`` and ``v`` into ``w``

* adds a state ``w`` with the arcs that leave ``v``,
* adds arcs ``w`` wherever arcs ``u`` are, and
* cuts the arc ``v`` at state ``u``.

Copied arcs are not stored.  A state keeps what it was made from and when, and the table of
cuts tells whether an arc was still there at that time; so the tables grow with the merges
and not with the square of the vocabulary.

A pattern splits texts into words first, and each word is encoded once and then remembered.
Decoding emits the labels of the arcs: the bytes of each token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.textarrays import blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the tokenizer splits texts into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words kept with their tokens, and the longest of them.
KNOWN_WORDS = 1_000_000
KNOWN_LENGTH = 64
_LABEL = -1  # beside the bytes 0 to 255 in a node of the prefix table
_NOW = 1 << 62

_encoders: dict[tuple[str, bool], Encoder] = {}


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the tokenizer's file.

    Visible Latin-1 characters stand for themselves, all other bytes for characters from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Automaton:
    """The automaton of a list of merges; tokens are numbers and ``labels`` has their bytes."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``labels``: the bytes of every token.  ``merges``: (u, v, w) in order."""
        self.labels = labels
        self.made = {token: -1 for token, label in labels.items() if len(label) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cuts: dict[tuple[int, int], int] = {}
        self.never: set[int] = set()
        for time, merge in enumerate(merges):
            self._add_gadget(time, *merge)
        self.prefixes: dict = {}
        for token in self.made:
            node = self.prefixes
            for byte in labels[token]:
                node = node.setdefault(byte, {})
            node[_LABEL] = token

    def _add_gadget(self, time: int, u: int, v: int, w: int) -> None:
        if w in self.made or not (u in self.made or u in self.never) or not (v in self.made or v in self.never):
            raise ValueError("every token must be made by one merge, before it is merged itself")
        if u in self.never or v in self.never or not self.has_arc(u, v):
            self.never.add(w)  # earlier merges leave no such pair
            return
        self.made[w] = time
        self.parts[w] = u, v
        self.cuts[u, v] = time

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token ``state``.

        The newer of the two got its arcs from a part of it.  So look there, at the time of the
        copy.  Of a run ``uuu`` the first two merge: ``u`` is never followed by ``uu``.
        """
        made, parts = self.made, self.parts
        until = _NOW
        while True:
            if self.cuts.get((state, token), until) < until:
                return False
            if made[state] == made[token] == -1:
                return True
            if made[state] > made[token]:
                until = made[state]
                state = parts[state][1]
            elif made[state] < made[token]:
                until = made[token] + 1
                token = parts[token][0]
            else:
                until = made[state]
                token, state = parts[state]

    def _labels_at(self, word: bytes, at: int) -> list[int]:
        """Tokens whose labels ``word`` has at ``at``, shortest first."""
        found, node = [], self.prefixes
        while at < len(word) and (node := node.get(word[at])) is not None:
            if _LABEL in node:
                found.append(node[_LABEL])
            at += 1
        return found

    def path(self, word: bytes) -> list[int]:
        """The tokens of a word: the path whose labels spell it.

        Longer labels are tried first.  Only one path leads to each place in a word, so a place
        that proves to be a dead end is never met again.
        """
        tokens: list[int] = []
        untried: list[list[int]] = []
        at = 0
        while at < len(word):
            arcs = self._labels_at(word, at)
            while tokens and not (arcs and self.has_arc(tokens[-1], arcs[-1])):
                if arcs:
                    arcs.pop()
                else:  # a dead end: back to the place before
                    at -= len(self.labels[tokens.pop()])
                    arcs = untried.pop()
            tokens.append(arcs.pop())
            untried.append(arcs)
            at += len(self.labels[tokens[-1]])
        return tokens


class _KnownWords(dict):
    """Words and their tokens, as the bytes of 32-bit numbers."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        tokens = np.array(self.automaton.path(word.encode()), np.int32).tobytes()
        if len(word) <= KNOWN_LENGTH:
            self[word] = tokens
        return tokens


class Encoder:
    """Encodes and decodes whole texts with the merges of a tokenizer's file.

    With ``special``, the file's special tokens are recognised inside texts; otherwise their
    strings are ordinary text.
    """

    def __init__(self, description: str, special: bool = True):
        model, added = json.loads(description)["model"], json.loads(description)["added_tokens"]
        byte_of, ids = byte_characters(), model["vocab"]
        labels = {token: bytes(map(byte_of.__getitem__, name)) for name, token in ids.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.automaton = Automaton(labels, [(ids[u], ids[v], ids[u + v]) for u, v in pairs])
        self.known = _KnownWords(self.automaton)
        self.labels = [labels.get(token, b"") for token in range(max([*labels, *(t["id"] for t in added)]) + 1)]
        self.special = {}
        for token in added:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError("special tokens that take up white space or whole words only are not supported")
            self.labels[token["id"]] = token["content"].encode()
            self.special[token["content"]] = np.array([token["id"]], np.int32).tobytes()
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.apart = regex.compile(f"({'|'.join(longest_first)})") if special and self.special else None
        self._split = Tokenizer.from_str(description).pre_tokenizer.pre_tokenize_str
        self._same: set[str] = set()
        self._other: set[str] = set()

    def words(self, text: str) -> list[str]:
        """The text's words.

        ``WORDS`` finds them, unless the text has a character that newer versions of Unicode
        class differently from the tokenizer; then the tokenizer splits the text itself.
        """
        for c in set(text) - self._same:
            if c not in self._other:
                trial = f"a{c}1{c}!"
                same = [trial[a:b] for _, (a, b) in self._split(trial)] == WORDS.findall(trial)
                (self._same if same else self._other).add(c)
        if self._other and not self._other.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self._split(text)]
        return WORDS.findall(text)

    def _ordinary(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words(text)))

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if self.apart is None or not self.apart.search(text):
            return np.frombuffer(self._ordinary(text), np.int32)
        parts = self.apart.split(text)
        parts[::2] = map(self._ordinary, parts[::2])
        parts[1::2] = map(self.special.__getitem__, parts[1::2])
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, tokens: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, tokens)).decode(errors="replace")


def encoder(description: str, special: bool = True) -> Encoder:
    """The encoder of a tokenizer's file, made once a process."""
    key = sha256(description.encode()).hexdigest(), special
    if key not in _encoders:
        _encoders[key] = Encoder(description, special)
    return _encoders[key]


def read_description(path: str | None = None) -> str:
    """A tokenizer's file; by default ``TOKENIZER_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _mapped(rows: DataFrame, description: str, special: bool, schema: str,
            work: Callable[[Encoder, pa.RecordBatch], Iterator[list[pa.Array]]]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(description)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value, special)
        for batch in batches:
            for columns in work(own, batch):
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema)


def _encoded(own: Encoder, batch: pa.RecordBatch, decoded: bool) -> Iterator[list[pa.Array]]:
    for first, data, offsets in blocks(batch.column(1)):
        data = data.tobytes()
        rows = [own.encode(data[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ends = np.cumsum([0, *map(len, rows)])
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows)))
        texts = [pa.array([own.decode(row.tolist()) for row in rows], pa.string())] if decoded else []
        yield [batch.column(0).slice(first, len(rows)), tokens, *texts]


def encode(docs: DataFrame, description: str, special: bool = True, decoded: bool = False,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, tokens): the token ids of every whole text, one row for each row of ``docs``.

    Null and empty texts have an empty array.  Ids may be null or repeated.  With ``decoded``,
    a third column has the text that the ids decode to.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, tokens array<int>" + (", decoded string" if decoded else "")
    return _mapped(rows, description, special, schema, lambda own, batch: _encoded(own, batch, decoded))


def decode(encoded: DataFrame, description: str) -> DataFrame:
    """(doc_id, text) from the ids in ``tokens``; a null array gives an empty text."""

    def work(own: Encoder, batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        texts = [own.decode(tokens.as_py() or []) for tokens in batch.column(1)]
        yield [batch.column(0), pa.array(texts, pa.string())]

    return _mapped(encoded.select("doc_id", "tokens"), description, True, "doc_id long, text string", work)
