"""Turning feed records into typed sales, rejected lines and envelopes.

The parse is a chain of projections, each computing a piece once: the regex match,
its comma split, the date/sequence split, then typed values and the reject reason.
Spark does not eliminate common subexpressions inside ``CASE WHEN`` branches or in
filters, so writing the fields as one nested expression per column would rerun the
regex for every field.  Rows are kept with :func:`keep_where` rather than
``filter`` for the same reason: a filter on the reject reason would be pushed below
the projections and re-derive the whole parse from the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.grammar import (
    ENVELOPE_RECORD_PATTERN,
    ENVELOPE_TOKEN_PATTERN,
    LEADING_ENVELOPE_PREFIX,
    SALE_SEARCH_PATTERN,
    calendar_date,
    seconds_of_day,
    wall_clock_ts,
)

SALE_COLUMNS = ["sale_date", "seq", "sale_ts", "product_code", "quantity", "amount"]
POSITION_COLUMNS = ["kafka_partition", "kafka_offset"]


def keep_where(df: DataFrame, condition: Column, produced: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true.

    The ``produced`` columns (those computed by the parse) are emitted by a
    zero-or-one-row generator instead of passing through a ``filter``.  Filters on
    them - written by a caller, or inferred by the optimizer from a later join - then
    stay above the generator instead of being pushed below the projections that
    compute them, where they would re-run the parse from the raw text.  The other
    columns pass through, so filters and pruning on them still reach the scan.
    """
    carried = [c for c in df.columns if c not in produced]
    packed = F.slice(
        F.array(F.struct(*[F.col(c) for c in produced])),
        1,
        F.when(condition, F.lit(1)).otherwise(F.lit(0)),
    )
    return df.select(*carried, F.inline(packed)).select(*df.columns)


def classify_lines(raw: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every input row with the typed sale columns and ``reason`` (null when accepted).

    ``keep`` lists input columns to carry (default: all of them).  Reasons, first
    that applies: ``no_match`` (null value or no match, e.g. a negative amount),
    ``extra_fields`` (the time group holds a comma), ``bad_date`` (year not four
    digits, month or day over two digits, or no such calendar day), ``bad_amount``
    (amount beyond BIGINT).  A bad time of day only nulls ``sale_ts``.
    """
    keep = list(raw.columns if keep is None else keep)
    carried = keep + ([value_col] if value_col not in keep else [])
    matched = raw.select(
        *carried, F.regexp_extract(F.col(value_col), SALE_SEARCH_PATTERN, 0).alias("_match")
    )
    split = matched.select("*", F.split("_match", ",").alias("_parts"))
    fields = split.select(
        *carried,
        "_match",
        F.size("_parts").alias("_n_parts"),
        F.split(F.get("_parts", 0), "-").alias("_head"),
        F.get("_parts", 1).alias("_time"),
        F.try_element_at("_parts", F.lit(-3)).alias("product_code"),
        F.try_element_at("_parts", F.lit(-2)).alias("_quantity"),
        F.try_element_at("_parts", F.lit(-1)).alias("_amount"),
    )
    typed = fields.select(
        *carried,
        "_match",
        "_n_parts",
        calendar_date(
            F.get("_head", 0), F.get("_head", 1), F.get("_head", 2)
        ).alias("sale_date"),
        F.get("_head", 3).try_cast("bigint").alias("seq"),
        seconds_of_day(F.col("_time")).alias("_seconds"),
        "product_code",
        F.col("_quantity").try_cast("bigint").alias("quantity"),
        F.col("_amount").try_cast("bigint").alias("amount"),
    )
    reason = (
        F.when(F.col(value_col).isNull() | (F.col("_match") == ""), F.lit("no_match"))
        .when(F.col("_n_parts") > 5, F.lit("extra_fields"))
        .when(F.col("sale_date").isNull(), F.lit("bad_date"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
    )
    return typed.select(
        *keep,
        "sale_date",
        "seq",
        wall_clock_ts(F.col("sale_date"), F.col("_seconds")).alias("sale_ts"),
        "product_code",
        "quantity",
        "amount",
        reason.alias("reason"),
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The sales of a :func:`classify_lines` result (rows without a reason), without ``reason``."""
    return keep_where(classified, F.col("reason").isNull(), SALE_COLUMNS + ["reason"]).drop("reason")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The rejected rows of a :func:`classify_lines` result, typed sale columns dropped."""
    kept = [c for c in classified.columns if c not in SALE_COLUMNS]
    return keep_where(classified.select(*kept), F.col("reason").isNotNull(), ["reason"])


def parse_sales(raw: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed sales from log lines, keeping only lines that can be counted.

    Output: the ``keep`` columns (default: topic position) followed by ``sale_date``,
    ``seq``, ``sale_ts``, ``product_code``, ``quantity``, ``amount``.  One row per
    accepted input row; repeated rows stay.  Works on batch and streaming input.
    """
    if keep is None:
        keep = [c for c in POSITION_COLUMNS if c in raw.columns]
    return accepted_rows(classify_lines(raw, value_col, keep))


def rejected_lines(raw: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Lines that cannot be counted as sales, with the first reason that applies.

    Output: the ``keep`` columns (default: topic position), the value and ``reason``.
    Accepted (:func:`parse_sales`) and rejected rows partition the input.
    """
    if keep is None:
        keep = [c for c in POSITION_COLUMNS if c in raw.columns]
    keep = keep + ([value_col] if value_col not in keep else [])
    return rejected_rows(classify_lines(raw, value_col, keep)).select(*keep, "reason")


def unwrap_envelope(raw: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split each message into ``msg_id`` and ``record`` by the envelope token rule.

    Tokens are maximal runs of ASCII letters, digits, '-', ':' and ','.  With two or
    more tokens the next-to-last token is the message id and the record is the first
    run of digits, ',', ':' and '-' inside the last token ('' when it has none).
    With fewer tokens, or a null value, the id is null and the record is the value.
    ``keep`` lists carried columns (default: topic position and broker time).
    """
    if keep is None:
        keep = [c for c in POSITION_COLUMNS + ["kafka_ts"] if c in raw.columns]
    tokens = raw.select(
        *keep,
        F.col(value_col).alias("_value"),
        F.regexp_extract_all(F.col(value_col), F.lit(ENVELOPE_TOKEN_PATTERN), 0).alias("_tokens"),
    )
    many = F.coalesce(F.size("_tokens") >= 2, F.lit(False))
    return tokens.select(
        *keep,
        F.when(many, F.try_element_at("_tokens", F.lit(-2))).alias("msg_id"),
        F.when(
            many,
            F.regexp_extract(F.try_element_at("_tokens", F.lit(-1)), ENVELOPE_RECORD_PATTERN, 0),
        ).otherwise(F.col("_value")).alias("record"),
    )


def split_leading_envelope(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``msg_id`` and ``record`` for feeds whose envelopes lead with ``SOURCE MSG_ID ``.

    SOURCE and MSG_ID are runs of ASCII letters, digits and '-', each followed by one
    space, and MSG_ID holds a digit; the record is the rest of the value.  Other
    values get a null id and keep the whole value as the record.
    """
    with_prefix = raw.withColumn(
        "_envelope", F.regexp_extract(F.col(value_col), LEADING_ENVELOPE_PREFIX, 0)
    )
    is_envelope = F.coalesce(F.col("_envelope") != "", F.lit(False))
    return with_prefix.select(
        *raw.columns,
        F.when(is_envelope, F.regexp_extract("_envelope", LEADING_ENVELOPE_PREFIX, 2)).alias("msg_id"),
        F.when(is_envelope, F.substring(F.col(value_col), F.length("_envelope") + 1, 1 << 30))
        .otherwise(F.col(value_col)).alias("record"),
    )
