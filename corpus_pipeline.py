"""Turns the documents of a corpus into token ids for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and gives a DataFrame that is written as Parquet and read
again as the next one's `docs`, so a lost executor or a new start costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from foilwatch.llm import byte_bpe, decontaminate, language_id, line_dedup, ngram_join, queries
from foilwatch.session import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in a language that the corpus is made for."""
    return language_id.in_known_language(docs, queries.LANGUAGES)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes the lines that a source repeats all over out of its documents."""
    return line_dedup.without_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return ngram_join.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces the texts with their token ids."""
    return byte_bpe.tokenized(docs, queries.rank_file())


STAGES = [
    ("language ID", known_languages),
    ("line dedup", boilerplate_lines),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("byte-level BPE", token_ids),
]


def _finished(spark: SparkSession, marker: str) -> str | None:
    """The folder that a finished stage wrote, if its marker is there."""
    try:
        row = spark.read.schema("folder string").parquet(marker).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row.folder


def run(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """All stages over the documents of a folder of tables. What each stage gives stays in `run_folder`, by
    default a new one beside the session's checkpoints. A run that stopped goes on after its last
    finished stage when it is started again with the same folder and tables."""
    run_folder = run_folder or f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        marker = f"{run_folder}/finished-{number}"
        folder = _finished(spark, marker)
        if not folder:
            folder = f"{run_folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, tables_dir).write.parquet(folder)
            spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(marker)
        docs = spark.read.parquet(folder)
    return docs
