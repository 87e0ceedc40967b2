"""Loading the input tables of a tables folder, and the derived inputs most reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.enrich import enrich_category
from tillroll.operators.parsing import parse_sales
from tillroll.session import table_path
from tillroll.sources.feed import read_feed, spread
from tillroll.sources.menu import read_catalog, read_menu_lines
from tillroll.sources.store import read_opening_totals, read_store

FEED_TABLE = "tr_events"
MENU_TABLE = "menu_info"
OPENING_TABLE = "opening_totals"
STORE_TABLE = "total_store"


#: Session setting with the number of tasks over which to deal the feed before parsing; unset, it stays as landed.
FEED_PARTITIONS = "spark.tillroll.feed.partitions"


def dealt(feed: DataFrame) -> DataFrame:
    """The feed, dealt over as many tasks as the session asks for; works for streams as well."""
    wanted = feed.sparkSession.conf.get(FEED_PARTITIONS, None)
    return spread(feed, int(wanted) if wanted else None)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dealt(read_feed(spark, table_path(tables_dir, FEED_TABLE)))


def menu_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_menu_lines(spark, table_path(tables_dir, MENU_TABLE))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(menu_lines(spark, tables_dir))


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store(spark, table_path(tables_dir, STORE_TABLE))


def opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_opening_totals(spark, table_path(tables_dir, OPENING_TABLE))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales of every feed row (replays and retries count)."""
    return parse_sales(feed(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales joined to the catalog on exact code text."""
    return enrich_category(sales(spark, tables_dir), catalog(spark, tables_dir))


def latest_sale_date(spark: SparkSession, tables_dir: str):
    """The last business day with a sale; the default 'today' of the day reports."""
    return sales(spark, tables_dir).agg(F.max("sale_date")).first()[0]
