"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.llm.packing import pack_documents
from shipwake.llm.passages import remove_repeated_passages
from shipwake.llm.quality import score_quality
from shipwake.llm.queries import word_vocabulary
from shipwake.llm.repetition import judge_repetition
from shipwake.llm.simhash import drop_near_duplicates
from shipwake.session import scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.filter("kept").select(docs.columns)


def keep_varied_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return judge_repetition(docs).filter("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long passages that the corpus repeats out of the texts."""
    cut = remove_repeated_passages(docs, keep_layout=True).withColumnRenamed("kept", "text")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_varied_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns the pieces of packed sequences.

    Each stage is written to the shared checkpoint folder, so that a lost
    executor costs one stage's tasks and not the whole run.
    """
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
