"""Token counts by section: texts are encoded whole, and each token is attributed by its place.

Encoding sections one by one would cut tokens at their borders and count them wrongly.
Here a document's sections are joined, encoded once, and the tokens' character spans are
joined with the sections' spans.  A token that crosses a border belongs to one section by
an explicit rule, so the counts of a document always add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.mergeautomaton import encoder, read_description

RULES = ("first", "last", "most")


def attribute(sizes: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the lengths of the tokens and of the sections that they cover.

    ``first`` and ``last`` go by a token's first or last byte.  ``most`` takes the section
    that holds most of its bytes, of equals the earliest.
    """
    ends = np.cumsum(sizes)
    borders = np.cumsum(sections)
    first = np.searchsorted(borders, ends - sizes, side="right")
    last = np.searchsorted(borders, ends - 1, side="right")
    owner = last if rule == "last" else first
    if rule == "most":
        starts = borders - sections
        for k in np.flatnonzero(last > first):
            inside = np.arange(first[k], last[k] + 1)
            held = np.minimum(borders[inside], ends[k]) - np.maximum(starts[inside], ends[k] - sizes[k])
            owner[k] = inside[held.argmax()]
    return np.bincount(owner, minlength=len(sections))


def token_counts(
    docs: DataFrame, sections: Column, id_col: str = "doc_id", tokenizer_file: str | None = None, rule: str = "first"
) -> DataFrame:
    """(doc_id, section, first_char, end_char, n_tokens): one row for each section of each document.

    ``sections`` is an array of strings that make up the document when joined; see ``lines``
    and ``fields``.  Null sections are empty, and empty ones have no tokens.  A document
    whose array is null has one empty section.  The driver reads ``tokenizer_file`` and
    hands it to the tasks; for the default see :func:`tillroll.llm.mergeautomaton.read_description`.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value, special=False)
        sizes = np.array(list(map(len, own.labels)))
        for batch in batches:
            counts, chars, numbers, rows = [], [], [], []
            for row, texts in enumerate(batch.column(1).to_pylist()):
                texts = [t or "" for t in texts or [""]]
                tokens = own.encode("".join(texts))
                counts.append(attribute(sizes[tokens], np.array([len(t.encode()) for t in texts]), rule))
                chars.append(np.cumsum([0, *map(len, texts)]))
                numbers.append(np.arange(len(texts)))
                rows.append(np.full(len(texts), row))
            if rows:
                firsts, ends = (np.concatenate([c[part] for c in chars]) for part in (slice(-1), slice(1, None)))
                columns = [np.concatenate(numbers), firsts, ends, np.concatenate(counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *map(pa.array, columns)],
                    ["doc_id", "section", "first_char", "end_char", "n_tokens"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), sections.alias("sections"))
    return rows.mapInArrow(count, "doc_id long, section long, first_char long, end_char long, n_tokens long")


def lines(text_col: str = "text") -> Column:
    """A text's lines as sections; each keeps its line break."""
    return F.split(F.col(text_col), r"(?s)(?<=\n)(?=.)")


def fields(*columns: str, between: str = "\n") -> Column:
    """Several columns as the sections of one document, each but the last followed by ``between``."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.array(*(F.concat(t, F.lit(between)) for t in texts[:-1]), texts[-1])
