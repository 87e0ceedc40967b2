"""The corpus operators over the tables of a folder, with production parameters.

Every function takes (spark, tables_dir), reads whole tables and returns a full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    chat,
    contamination,
    credentials,
    language,
    mergeautomaton,
    neardup,
    pieces,
    pseudonyms,
    quality,
    tokencounts,
    vptree,
)
from tillroll.session import table_path

#: Setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.tillroll.pseudonym.key"
#: Documents that score lower are not taken for good ones.
GOOD_SCORE = 0.7


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out() -> Column:
    """A fixed quarter of all documents, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def pseudonym_key(spark: SparkSession) -> str:
    """The key of this deployment; the default is public and only fit for trials."""
    return spark.conf.get(KEY_SETTING, "trial")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, pieces, n_pieces, restored): SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode(_read(spark, tables_dir, "documents"), pieces.read_vocabulary(), verify=True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document, learnt outside the held-out quarter."""
    found = language.predict_language(_read(spark, tables_dir, "documents"), train=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents by group of near duplicates."""
    return neardup.near_duplicates(_read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): secrets and linked credentials of every document."""
    return credentials.summarise(credentials.scan_secrets(_read(spark, tables_dir, "documents")))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(conv_id, assistant, part, segments, text): each conversation once for each participant."""
    return chat.rotate_perspectives(_read(spark, tables_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ten vectors nearest to every hundredth one."""
    return vptree.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): quality of every document, learnt outside the held-out quarter."""
    docs = _read(spark, tables_dir, "documents")
    trees = quality.learn_quality(docs, _read(spark, tables_dir, "labels"), train=~held_out())
    return quality.score_quality(docs, trees).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced, and n_replaced, the number of values."""
    docs = _read(spark, tables_dir, "documents")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="n_replaced")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, similarity, distance, first_word, words): benchmark items found in documents."""
    return contamination.benchmark_matches(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, section, first_char, end_char, n_tokens): tokens of every line of every document."""
    return tokencounts.token_counts(_read(spark, tables_dir, "documents"), tokencounts.lines())


def merge_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document encoded by byte-pair merges, and decoded again."""
    docs = _read(spark, tables_dir, "documents")
    encoded = mergeautomaton.encode(docs, mergeautomaton.read_description(), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): two tokenizers' tokens of every document."""
    docs = _read(spark, tables_dir, "documents")
    aligned = alignment.align(docs, mergeautomaton.read_description(), alignment.read_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.link_statistics(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
