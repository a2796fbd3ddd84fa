"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as a DataFrame read
from Parquet, and returns what it keeps of them.  The last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riderisk.llm.byte_bpe import encode_documents
from riderisk.llm.decontaminate import remove_benchmark_passages
from riderisk.llm.language_id import identify
from riderisk.llm.near_duplicates import keep_one_of_each_class
from riderisk.llm.repeated_passages import remove_repeated_passages
from riderisk.session import new_run_dir, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is not known, empty ones among them."""
    return identify(docs, "text", "lang", host="source").where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out that occur more than once in the corpus."""
    return remove_repeated_passages(docs).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out."""
    return remove_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids with the bytes' offsets."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
