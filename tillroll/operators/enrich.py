"""Attaching the menu category to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog, in bytes of key and category text, that is shipped whole to every
# executor.  Above it the join shuffles both sides (AQE still splits skewed codes).
BROADCAST_CATALOG_BYTES = 64 * 1024 * 1024


def catalog_size(catalog: DataFrame) -> tuple[int, int]:
    """Rows and text bytes of a catalog, measured with one small aggregate job."""
    row = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(
            F.sum(F.octet_length("product_code") + F.coalesce(F.octet_length("category"), F.lit(0))),
            F.lit(0),
        ).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def fits_broadcast(catalog: DataFrame, limit_bytes: int = BROADCAST_CATALOG_BYTES) -> bool:
    """True when the measured catalog is small enough to broadcast.

    Each row costs its text plus a fixed per-row overhead in the broadcast hash
    relation, which the estimate includes.
    """
    rows, text_bytes = catalog_size(catalog)
    return text_bytes + 48 * rows <= limit_bytes


def enrich_category(sales: DataFrame, catalog: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner equi-join of sales to the catalog on exact ``product_code`` text.

    Unknown products drop out and a code listed n times yields n rows.  The catalog
    is broadcast only when its measured size is within
    :data:`BROADCAST_CATALOG_BYTES` (pass ``broadcast`` to skip the measurement when
    the caller already knows); otherwise Spark shuffles both sides on the code.
    Works for batch and streaming ``sales`` against a static catalog.
    """
    if broadcast is None:
        broadcast = fits_broadcast(catalog)
    right = catalog.select("product_code", "category")
    if broadcast:
        right = F.broadcast(right)
    return sales.join(right, on="product_code", how="inner").select(
        *sales.columns, "category"
    )
