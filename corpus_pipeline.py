"""Clean a corpus for language-model training: five stages from raw documents to tokens.

``run(spark, data_dir)`` applies them to ``documents``.  Every stage is a function of
(spark, docs, data_dir); its result is written as Parquet in the shared folder and read again as
the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.byte_pairs import checked_tokens
from forumlens.llm.decontaminate import drop_contaminated
from forumlens.llm.line_templates import drop_recurring_lines
from forumlens.llm.near_duplicates import keep_one_of_each_group
from forumlens.llm.queries import rank_file
from forumlens.llm.storage import free_name, stored
from forumlens.llm.toxicity import drop_toxic
from forumlens.sources.tables import table_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the model fitted on ``labels`` holds for toxic."""
    return drop_toxic(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines whose template recurs in unrelated documents; ``n_chars`` follows the text."""
    return drop_recurring_lines(docs).drop("n_dropped").withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids, their number, and whether they decode to the text."""
    tokens = free_name(docs, "tokens")
    encoded = docs.withColumn(tokens, checked_tokens(F.col("text"), rank_file()))
    return encoded.withColumns({
        "token_ids": F.col(tokens)["ids"], "decodes": F.col(tokens)["decodes"],
        "n_tokens": (F.octet_length(F.col(tokens)["ids"]) / 4).cast("long")}).drop(tokens)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line templates", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_documents),
    ("byte pairs", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` that pass all stages, with their tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
