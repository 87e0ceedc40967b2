"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds a bounded sample of labelled text.  A document
is cut, from left to right, into the longest phrases that occur in that sample; text of
the same language needs fewer phrases.  The number of phrases, times the bits it takes to
point into the sample, is the document's cost in that language, and the cheapest one wins.

The automaton becomes a table of (state, symbol) -> (next state, did a phrase end), where a
failed match starts the next phrase at once.  All documents of a batch then advance together,
one table lookup a byte.  Phrases also end at every ``SEGMENT`` bytes, which costs each
language the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.textarrays import blocks

SEGMENT = 256
UNDETERMINED = "und"
#: Places in a long text from which a sample is taken.
PASSAGES = 5

#: Bytes as symbols: a letter of either case counts once, all ASCII non-letters are a gap.
_FOLD = np.zeros(256, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def phrase_table(sample: bytes, codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Suffix automaton of ``sample`` as a lookup table; entries are 2 * next state + phrase ended.

    ``codes`` maps bytes to symbols from 1 up; 0 stands for bytes that no sample has.  The
    last column is for padding and leaves the state as it is.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in codes[np.frombuffer(sample, np.uint8)].tolist():
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[at] + 1 != length[target]:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        last = state
    table = np.zeros((len(follow), n_codes + 1), np.int32)
    restart = np.ones(n_codes + 1, np.int32)
    for symbol, state in follow[0].items():
        restart[symbol] = 2 * state + 1
    table[:] = restart
    for state, steps in enumerate(follow):
        for symbol, target in steps.items():
            table[state, symbol] = 2 * target
        table[state, n_codes] = 2 * state
    return table


class LanguageModel:
    """Phrase tables of all languages over one set of symbols."""

    def __init__(self, samples: dict[str, str]):
        folded = {k: _FOLD[np.frombuffer(v.encode(), np.uint8)].tobytes() for k, v in sorted(samples.items()) if v}
        self.languages = list(folded)
        seen = np.unique(np.frombuffer(b"".join(folded.values()), np.uint8))
        codes = np.zeros(256, np.uint8)
        codes[seen] = np.arange(1, len(seen) + 1)
        self.padding = len(seen) + 1
        self.codes = codes[_FOLD]
        self.tables = [phrase_table(s, codes, self.padding) for s in folded.values()]
        self.bits = np.array([np.log2(len(s) + 1) for s in folded.values()])

    def costs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits a document's phrases take in each language: one row a document."""
        lengths = np.diff(offsets)
        pieces = -(-lengths // SEGMENT)
        firsts = np.concatenate(([0], np.cumsum(pieces)))
        place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        steps = np.full((SEGMENT, firsts[-1]), self.padding, np.uint8)
        steps[place % SEGMENT, place // SEGMENT + np.repeat(firsts[:-1], lengths)] = self.codes[data]
        row = np.repeat(np.arange(len(lengths)), pieces)
        costs = np.empty((len(lengths), len(self.tables)))
        for k, table in enumerate(self.tables):
            flat, width = table.ravel(), table.shape[1]
            state = np.zeros(firsts[-1], np.int32)
            phrases = np.ones(firsts[-1], np.int32)
            for symbols in steps:
                entry = flat[state * width + symbols]
                phrases += entry & 1
                state = entry >> 1
            costs[:, k] = np.bincount(row, phrases, len(lengths)) * self.bits[k]
        return costs


def labelled_samples(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, train: Column, documents: int, characters: int
) -> dict[str, str]:
    """For each language passages of some labelled documents, joined by blank lines.

    A text of up to ``characters`` characters is taken whole, of a longer one ``PASSAGES`` passages
    from its beginning to its end.  Ids are chosen before any text is read, and about
    ``documents`` * ``characters`` characters a language reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        docs.filter(train & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= documents)
        .select("id", "lang")
    )
    text, passage = F.col(text_col), characters // PASSAGES
    apart = (F.length(text) - passage) / (PASSAGES - 1)
    spread = [F.substring(text, F.floor(apart * k).cast("int") + 1, F.lit(passage)) for k in range(PASSAGES)]
    sample = F.when(F.length(text) <= characters, text).otherwise(F.concat_ws("\n", *spread))
    rows = docs.select(F.col(id_col).alias("id"), sample.alias("text")).join(F.broadcast(chosen), "id").filter("text is not null").orderBy("id", "text").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n\n".join(texts) for lang, texts in samples.items()}


def predict_language(
    docs: DataFrame,
    train: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    documents: int = 60,
    characters: int = 300,
) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its whole text.

    The model learns from rows where ``train`` holds and a language is given: ``characters``
    from all over each of ``documents`` texts a language.  score is how much dearer the second-best
    language is, as a share of its cost: 0 for a tie, which goes to the first name in
    alphabetical order.  Texts that are null or have no letter get ``und`` and 0, as does
    every text if there is nothing to learn from; with one language known, the score is 1.
    """
    samples = labelled_samples(
        docs, id_col, text_col, lang_col, F.lit(True) if train is None else train, documents, characters
    )
    shared = docs.sparkSession.sparkContext.broadcast(LanguageModel(samples))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                n = len(offsets) - 1
                has_letter = batch.column(2).slice(first, n).to_numpy(zero_copy_only=False).astype(bool)
                if model.languages:
                    costs = model.costs(data, offsets)
                    best = np.where(has_letter, costs.argmin(axis=1), len(model.languages))
                    ranked = np.sort(np.column_stack((costs, np.full(n, np.inf))), axis=1)
                    score = np.where(has_letter, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
                else:
                    best, score = np.zeros(n, np.int64), np.zeros(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), names.take(pa.array(best)), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    rows = docs.select(
        F.col(id_col).cast("long"), F.col(text_col), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    ).toDF("doc_id", "text", "has_letter")
    return rows.mapInArrow(classify, "doc_id long, lang_pred string, score double")
