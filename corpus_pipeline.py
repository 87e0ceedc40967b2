"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; all but the last
return the columns of ``docs``.  ``run`` writes every stage's result as a table before the next
one starts, so lost executors cost no finished stage.

The first written table gives every row a key of its own, by which later stages drop rows.  So
rows that repeat a doc_id, or have none, are each judged by their own text.  A stage that is
called on a table without that key goes by doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.fs import hadoop_fs
from tillroll.llm import contamination, neardup, pieces, pseudonyms, quality
from tillroll.llm.queries import pseudonym_key
from tillroll.session import new_work_dir, table_path

#: Similarity in percent from which a training corpus keeps only one of two documents.
NEAR_PERCENT = 80
#: Column of the tables between stages that tells their rows apart.
ROW_KEY = "_row_key"


def _key_of(docs: DataFrame) -> str:
    return ROW_KEY if ROW_KEY in docs.columns else "doc_id"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that more likely than not are of low quality, as the labels mark it."""
    trees = quality.learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.good_documents(docs, trees)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from a similarity of 0.8 on."""
    return neardup.one_per_group(docs, id_col=_key_of(docs), percent=NEAR_PERCENT)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return contamination.uncontaminated(docs, benchmark, id_col=_key_of(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; a column n_chars follows the new text."""
    done = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, pieces, n_pieces): the SentencePiece ids of each document."""
    return pieces.encode(docs, pieces.read_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("contamination", keep_uncontaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last result stays below the checkpoint folder."""
    docs, before = spark.read.parquet(table_path(tables_dir, "documents")), None
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        kept = stage(spark, docs, tables_dir)
        if before is None:
            kept = kept.withColumn(ROW_KEY, F.monotonically_increasing_id())
        kept.write.parquet(path)
        if before:  # this run's own table of the stage before
            fs, folder = hadoop_fs(spark, before)
            fs.delete(folder, True)
        docs, before = spark.read.parquet(path), path
    return docs
