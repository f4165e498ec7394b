"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir), where docs are the documents that
the stage before it returned; all but the last return documents again. Each
result is stored before the next stage reads it, so a stage is computed once
and a lost executor costs no more than a part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import packing, quality_rules, repeated_passages, simhash, surrogates
from tablelens.llm.queries import surrogate_key, tokenizer_definition
from tablelens.sources.store import write_fresh
from tablelens.sources.tables import read_table


#: Shortest repeated passage that is cut. Fifty short words take about so many bytes.
PASSAGE_BYTES = 240


def _measured(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with the columns of ``before`` and n_chars of the new texts."""
    return after.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType)).select(before.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the rules are learned from the labels."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of about 50 words or more that occur elsewhere."""
    return _measured(docs, repeated_passages.without_repeats(docs, min_bytes=PASSAGE_BYTES))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with invented values in place of personal data."""
    return _measured(docs, surrogates.replace_personal_data(docs, surrogate_key()))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of token ids, with the documents that each holds."""
    return packing.training_sequences(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = write_fresh(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
        docs = spark.read.parquet(path)
    return docs
