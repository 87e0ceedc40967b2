"""SentencePiece encoding and decoding with the vocabulary of a byte-pair model.

Each task encodes a block of whole texts at once:

1. The block's distinct words are laid end to end and indexed by a suffix array.
2. Every piece of the vocabulary is looked up there by binary search, which gives the range
   of suffixes, and so all places, where it occurs.
3. These occurrences are edges from a position to a later one.  Sorted by position they say
   for any two neighbouring symbols whether, and how well, they join.
4. Relaxation: in every word the best-scored edge over two neighbours joins them, again and
   again until none is left.  That is the order in which byte-pair models merge, so the ids
   equal those of the model's own library.

Characters that no piece has become byte pieces, so decoding restores the text exactly, but
for U+2581, which stands for a space.  Models must leave texts unnormalised and put a space
before the first word.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textarrays import blocks

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BLOCK_TEXT_BYTES = 4 << 20
KNOWN_PIECES = 2_000_000
_NONE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """A model's pieces in matchable form: one row of character codes a piece.

    ``order`` ranks the pieces by score, ``alone`` marks ranks that several pieces share,
    which join one at a time, and ``strings`` has the bytes of each id.
    """

    characters: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    alone: np.ndarray
    bytes: np.ndarray
    strings: list[bytes]
    pattern: str


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a model file; by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    n = model.get_piece_size()
    special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i)}
    of_byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(n) if model.is_byte(i)}
    ids = np.array([i for i in range(n) if i not in special and not model.is_byte(i)])
    pieces = [model.id_to_piece(int(i)) for i in ids]
    lengths = np.array([len(p) for p in pieces])
    width = 4
    while width < max(lengths.max(), 8):
        width *= 2
    characters = np.unique(np.concatenate([np.frombuffer(p.encode("utf-32-le"), np.uint32) for p in pieces]))
    codes = np.zeros((len(pieces), width), np.uint64)
    for row, piece in zip(codes, pieces, strict=True):
        row[: len(piece)] = np.searchsorted(characters, np.frombuffer(piece.encode("utf-32-le"), np.uint32)) + 1
    scores, order = np.unique([-model.get_score(int(i)) for i in ids], return_inverse=True)
    strings = [model.id_to_piece(i).replace(SPACE, " ").encode() if i not in special else b"" for i in range(n)]
    for byte, i in of_byte.items():
        strings[i] = bytes([byte])
    # Spaces only start pieces, or fill them; full runs before another space stand alone.
    run = max(len(p) for p in pieces if not p.strip(SPACE))
    apart = "" if any("\n" in p for p in pieces) else "\n"
    pattern = f"{SPACE}{{{run}}}(?={SPACE})|{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|{apart}" if apart else "")
    return Vocabulary(
        characters=characters,
        codes=codes,
        lengths=lengths,
        ids=ids,
        order=order,
        alone=np.bincount(order, minlength=len(scores)) > 1,
        bytes=np.array([of_byte[b] for b in range(256)]),
        strings=strings,
        pattern=pattern,
    )


def _packed(codes: np.ndarray, bits: int) -> np.ndarray:
    """The last axis, of 64 / bits codes, as one number in the same order."""
    packed = codes[..., 0]
    for k in range(1, codes.shape[-1]):
        packed = (packed << np.uint64(bits)) | codes[..., k]
    return packed


def _sorted(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(places in sorted order, sorted keys)."""
    places = np.argsort(keys)
    return places, keys[places]


def occurrences(text: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All edges of ``text`` as sorted keys (position * (width + 1) + length), and each edge's piece.

    ``text`` holds character codes, with 0 between words.  Suffixes are ranked by their first
    8 characters (4, if the text has over 254 different ones), then by twice as many, until
    the longest piece fits.
    """
    n, width = len(text), words.codes.shape[1]
    present = np.flatnonzero(np.bincount(text, minlength=len(words.characters) + 1))
    present = present[present > 0]
    bits = 8 if len(present) < 255 else 16
    code = np.zeros(len(words.characters) + 1, np.uint64)
    code[present] = np.arange(1, len(present) + 1)
    own = code[words.codes]
    usable = np.flatnonzero((own > 0).sum(axis=1) == words.lengths)
    own, lengths = own[usable], words.lengths[usable]
    top = np.where(np.arange(width) < lengths[:, None], own, np.uint64((1 << bits) - 1))

    reach = 64 // bits
    padded = np.concatenate((code[text], np.zeros(reach, np.uint64)))
    keys = padded[:n]
    for k in range(1, reach):
        keys = (keys << np.uint64(bits)) | padded[k : n + k]
    ranges = [(_packed(own[:, k : k + reach], bits), _packed(top[:, k : k + reach], bits)) for k in range(0, width, reach)]
    while True:
        if reach == width:
            suffixes, steps = _sorted(keys, n)
        else:
            suffixes, steps = _sorted(keys, n)
            fresh = np.concatenate(([True], steps[1:] != steps[:-1]))
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(fresh) - 1
            steps = steps[fresh]
        (low, high), *_ = found = [(np.searchsorted(steps, a), np.searchsorted(steps, b, "right")) for a, b in ranges]
        if reach == width:
            break
        rank = np.concatenate((rank.astype(np.uint64), np.full(reach, rank[-1], np.uint64)))
        keys = (rank[:n] << np.uint64(32)) | rank[reach : n + reach]
        ranges = []
        for (a, b), (c, d) in zip(found[::2], found[1::2], strict=True):
            some = (b > a) & (d > c)
            first = (a.astype(np.uint64) << np.uint64(32)) | c.astype(np.uint64)
            last = (np.maximum(b, 1).astype(np.uint64) - np.uint64(1) << np.uint64(32)) | (np.maximum(d, 1).astype(np.uint64) - np.uint64(1))
            ranges.append((np.where(some, first, np.uint64(1)), np.where(some, last, np.uint64(0))))
        reach *= 2
    times = np.maximum(high - low, 0)
    piece = np.repeat(np.arange(len(times)), times)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times)
    edges = suffixes[np.repeat(low, times) + inside] * (width + 1) + lengths[piece]
    both = np.sort((edges << 20) | usable[piece])  # a vocabulary has fewer than 2^20 pieces
    return both >> 20, both & 0xFFFFF


def relax(word: np.ndarray, edges: np.ndarray, piece: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join symbols along the best edges; (word, start, piece or -1) of what remains.

    ``word`` gives each character's word, and -1 between words.
    """
    width = words.codes.shape[1]

    def piece_of(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        wanted = start * (width + 1) + stop - start
        at = np.minimum(np.searchsorted(edges, wanted), max(len(edges) - 1, 0))
        fits = (edges[at] == wanted) & (stop - start <= width) if len(edges) else np.zeros(len(start), bool)
        return np.where(fits, piece[at] if len(edges) else 0, -1)

    def rank_of(left: np.ndarray) -> np.ndarray:
        """Order in which each symbol joins its right neighbour, or _NONE."""
        right = np.minimum(left + 1, len(start) - 1)
        found = piece_of(start[left], stop[right])
        return np.where((found >= 0) & (right > left) & (word[left] == word[right]), words.order[found], _NONE)

    start = np.flatnonzero(word >= 0)
    word, stop, done = word[start], start + 1, []
    rank = rank_of(np.arange(len(start))) if len(start) else start
    while len(start):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        size = np.diff(np.append(first, len(word)))
        best = np.minimum.reduceat(rank, first)
        ended = np.repeat(best == _NONE, size)
        if ended.any():
            done.append((word[ended], start[ended], stop[ended]))
            word, start, stop, rank = word[~ended], start[~ended], stop[~ended], rank[~ended]
            continue
        join = np.flatnonzero(rank == np.repeat(best, size))
        # Of overlapping equals every other one joins, from the left; pieces of equal score join one at a time.
        fresh = np.concatenate(([True], (np.diff(join) > 1) | (np.diff(word[join]) > 0)))
        opening = np.maximum.accumulate(np.where(fresh, np.arange(len(join)), 0))
        leads = np.concatenate(([True], np.diff(word[join]) > 0))
        join = join[np.where(words.alone[rank[join]], leads, (np.arange(len(join)) - opening) % 2 == 0)]
        stop[join] = stop[join + 1]
        stays = np.ones(len(start), bool)
        stays[join + 1] = False
        moved = (np.cumsum(stays) - 1)[join]
        word, start, stop, rank = word[stays], start[stays], stop[stays], rank[stays]
        rank[moved] = rank_of(moved)
        before = moved[moved > 0] - 1
        rank[before] = rank_of(before)
    word, start, stop = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in (zip(*done, strict=True) if done else ((), (), ())))
    order = np.argsort(start)
    return word[order], start[order], piece_of(start[order], stop[order])


class Encoder:
    """Encodes blocks of texts; words of earlier blocks are not encoded again.

    Known words are forgotten once they hold ``KNOWN_PIECES`` pieces, which bounds the memory.
    """

    def __init__(self, words: Vocabulary):
        self.words, self.cut = words, re.compile(words.pattern).findall
        self.plain, self.odd = words.pattern.endswith("|\n"), re.compile(f"[\0\1{SPACE}]").search
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids = self.counts = np.zeros(0, np.int32)

    def _learn(self, new: list[str]) -> None:
        """Encode ``new`` words and append their pieces to those known."""
        words = self.words
        new = [w[1:] if w[:1] == "\1" else "\n" + w[1:] if w[:1] == "\0" else SPACE + w for w in new]
        points = np.frombuffer("\0".join(new).encode("utf-32-le") + bytes(4), np.uint32)
        at = np.minimum(np.searchsorted(words.characters, points), len(words.characters) - 1)
        text = np.where(words.characters[at] == points, at + 1, 0)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        word = np.full(len(points), -1)
        inside = np.ones(len(points), bool)
        inside[np.cumsum(lengths + 1) - 1] = False
        word[inside] = np.repeat(np.arange(len(new)), lengths)
        owner, start, piece = relax(word, *occurrences(text, words), words)

        # Characters without a piece become their bytes.
        ids = words.ids[piece]
        odd = np.flatnonzero(piece < 0)
        as_bytes = [words.bytes[list(chr(points[start[k]]).encode())] for k in odd]
        times = np.ones(len(ids), np.int64)
        times[odd] = [len(b) for b in as_bytes]
        places = np.cumsum(times) - times
        ids, owner = np.repeat(ids, times), np.repeat(owner, times)
        for k, values in zip(odd, as_bytes, strict=True):
            ids[places[k] : places[k] + len(values)] = values
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        self.counts = np.concatenate((self.counts, np.bincount(owner, minlength=len(new)).astype(np.int32)))

    def _cut(self, text: str) -> list[str]:
        """The words of ``text``, each with the spaces before it.

        Most texts have single spaces only, where a plain split does.  There ``\\0`` stands for
        the line break that starts a word, and all other words lack their space; words
        cut by the pattern are marked with ``\\1``.
        """
        if self.plain and "  " not in text and text[:1] != " " and not self.odd(text):
            return text.replace("\n", " \0").split(" ")
        return ["\1" + w for w in self.cut(SPACE + text.replace(" ", SPACE))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end to end, and the offset at which each text's ids start, with the total last)."""
        if len(self.ids) > KNOWN_PIECES:
            self._forget()
        known, numbered = len(self.number), self.number.__getitem__
        uses = [list(map(numbered, self._cut(t))) if t else [] for t in texts]
        if len(self.number) > known:
            self._learn(list(islice(self.number, known, None)))
        used = np.fromiter(chain.from_iterable(uses), np.int64)
        n = self.counts[used]
        ends = np.cumsum(n, dtype=np.int32)
        firsts = np.cumsum(self.counts, dtype=np.int32) - self.counts
        places = np.repeat(firsts[used] - ends + n, n)
        places += np.arange(len(places), dtype=np.int32)
        return self.ids[places], np.concatenate(([0], ends))[np.cumsum([0, *map(len, uses)])]


def _decoded(ids: list[int], strings: list[bytes]) -> str:
    return b"".join(map(strings.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode(
    docs: DataFrame, words: Vocabulary, id_col: str = "doc_id", text_col: str = "text", verify: bool = False
) -> DataFrame:
    """(doc_id, pieces, n_pieces): the ids of each whole text; empty and null texts have none.

    With ``verify``, each text is also decoded, and ``restored`` tells whether that gave it back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for first, _, offsets in blocks(batch.column(1), BLOCK_TEXT_BYTES):
                texts = [t or "" for t in batch.column(1).slice(first, len(offsets) - 1).to_pylist()]
                ids, ends = encoder.encode(texts)
                columns = {
                    "doc_id": batch.column(0).slice(first, len(texts)),
                    "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                    "n_pieces": pa.array(np.diff(ends), pa.int64()),
                }
                if verify:
                    parts = zip(texts, ends[:-1], ends[1:], strict=True)
                    same = [_decoded(ids[a:b].tolist(), shared.value.strings) == text for text, a, b in parts]
                    columns["restored"] = pa.array(same, pa.bool_())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long" + (", restored boolean" if verify else ""))


def decode(encoded: DataFrame, words: Vocabulary) -> DataFrame:
    """The rows of ``encode`` with their ``text`` restored; bytes that form no character read as U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_decoded(ids or [], shared.value.strings) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.select("doc_id", "pieces", "n_pieces")
    return rows.mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long, text string")
