"""The operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.llm import (adaptive_scan, jaccard_join, kd_search, language_mixture, main_text, mixing, packing,
                              repeated_passages, token_counts, token_files, toxicity)
from merchantlake.session import new_run_dir

MIXING_LEVELS = {"domain": mixing.DOMAIN, "lang": "lang", "source": "source"}
# Short texts and rare languages get more than they can fill; what they leave goes to their siblings.
MIXING_WEIGHTS = {"domain": {"long": 0.25, "medium": 0.55, "short": 0.2},
                  "lang": {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``docs`` with their label ``toxic``, without the fold that is held out."""
    labels = _table(spark, base, "labels").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(labels, "doc_id").where(_fold(4) != 2)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three folds in four."""
    docs = _table(spark, base, "documents")
    model = toxicity.train(labelled_documents(spark, docs, base))
    scored = model.score(docs.select("doc_id", "text"), "score")
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and where they stood."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, base, "documents"))
    return cleaned.select("doc_id", "text", "removed")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return jaccard_join.near_duplicate_groups(_table(spark, base, "documents"))


def section_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.tokens_by_section(_table(spark, base, "documents"), token_counts.read_ranks())


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document's tokens in training sequences, with a checksum of the ids."""
    packed = packing.packed_documents(_table(spark, base, "documents"), packing.read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four folds in five."""
    docs = _table(spark, base, "documents")
    model = language_mixture.train(docs.where(_fold(5) != 0))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "mixture")


def approximate_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Twenty near vectors of every twentieth vector."""
    vectors = _table(spark, base, "embeddings")
    return adaptive_scan.approximate_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, base, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, base, "embeddings")
    return kd_search.exact_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents as often as the target mixture of domains, languages and sources takes them."""
    mixed = mixing.mix_to_weights(_table(spark, base, "documents"), MIXING_LEVELS, MIXING_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", "epoch")


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's token ids lie in the files written for training, with their checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, base, "documents"), path, packing.read_tokenizer())
    return token_files.token_index(spark, path)
