"""Corpus jobs over a folder of landed tables: each is (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.llm import (
    byte_bpe,
    decontaminate,
    interpolated_lm,
    language_id,
    licenses,
    line_dedup,
    main_text,
    ngram_join,
    rank_files,
    sharding,
    token_lengths,
    vector_dedup,
)

#: Languages that the corpus is made for.
LANGUAGES = ["de", "en", "es", "fr"]
#: Shards of a training run.
SHARDS = 24
#: Rank file in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters beyond which a text goes to the linear encoder: the faster one fails on very long blanks.
LONG_TEXT = 100_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on more than a tenth of its pages."""
    cleaned = line_dedup.without_boilerplate(_table(spark, tables_dir, "documents"), dropped_column="lines_dropped")
    return cleaned.select("doc_id", "source", "lines_dropped", "text")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold the notice of a known license, and how much of it."""
    found = licenses.licenses_in(F.col("text"), licenses.NOTICES)
    return _table(spark, tables_dir, "documents").select("doc_id", F.inline(found))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token ids, and digests of them and of the text that they decode to."""
    path = rank_file()
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = byte_bpe.tokenized(documents, path).withColumns({
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
        "ids_sha256": F.sha2("token_ids", 256),
    })
    return byte_bpe.detokenized(ids, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256")
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a language model that four fifths of the documents teach."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    scores = interpolated_lm.scored(_table(spark, tables_dir, "documents"), train=fold != 1)
    return scores.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with the place and the number of changed words."""
    leaks = decontaminate.leaks_in(F.col("text"), _table(spark, tables_dir, "benchmark"))
    found = _table(spark, tables_dir, "documents").select("doc_id", F.inline(leaks))
    return found.withColumnRenamed("item", "item_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of equal texts, links to similar ones, and group."""
    return ngram_join.duplicate_groups(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links at a cosine of 0.9 or more, and the component that they form."""
    return vector_dedup.near_vectors(_table(spark, tables_dir, "embeddings"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle with equal row counts."""
    return sharding.shards(_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each context limit keeps of the documents, in tokens."""
    path, texts = rank_file(), _table(spark, tables_dir, "documents").select("text")
    is_long = F.coalesce(F.char_length("text") > LONG_TEXT, F.lit(False))
    usual = token_lengths.encoded_lengths(texts.filter(~is_long), "text", lambda: rank_files.reference_encoder(path))
    long = byte_bpe.tokenized(texts.filter(is_long), path).select((F.octet_length("token_ids") / 4).cast("long").alias("tokens"))
    return token_lengths.context_limits(token_lengths.length_histogram(usual.unionAll(long)))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and web page. Documents state a language and a source; pages
    have a markup language, and their address gives a host and its suffix."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id",
        F.lit(None).cast("long").alias("page_id"),
        "text",
        F.lower("lang").alias("declared"),
        F.col("source").alias("host"),
        F.lit("").alias("suffix"),
    )
    host = language_id.address_host(F.col("url"))
    pages = _table(spark, tables_dir, "pages").select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        language_id.visible_text(F.col("html")).alias("text"),
        language_id.markup_language(F.col("html")).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    return language_id.with_language(documents.unionByName(pages), LANGUAGES).select(
        "doc_id", "page_id", "host", "declared", "language", "confidence"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.with_main_text(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
