"""Turn raw documents into packed training sequences, stage by stage.

Toxic documents go, near duplicates shrink to one document, repeated passages
are cut out, sources are mixed to balanced weights, and what remains is packed.
Every stage is written before the next one reads it, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.llm import jaccard_join, mixing, packing, repeated_passages, reports, toxicity
from merchantlake.llm.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not reject."""
    model = toxicity.train(reports.labelled_documents(spark, docs, sf_dir))
    return model.score(docs, "_toxicity").where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing else go."""
    cleaned = repeated_passages.remove_repeated_passages(docs)
    emptied = (F.size("removed") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)).drop("removed")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of sources below their weight again."""
    return mixing.mix_to_weights(docs, reports.MIXING_LEVELS, reports.MIXING_WEIGHTS).drop("epoch")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and their place in the training sequences."""
    return packing.packed_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
