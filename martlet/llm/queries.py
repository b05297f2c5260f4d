"""The corpus operators applied to a folder of corpus tables with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.class_lm import fit_classes, score_texts
from martlet.llm.decontamination import find_contamination
from martlet.llm.divergence import source_divergence
from martlet.llm.language import fit_language, identify_language
from martlet.llm.licenses import scan_licenses
from martlet.llm.lines import repeated_lines
from martlet.llm.near_duplicates import near_duplicates
from martlet.llm.near_vectors import near_vectors
from martlet.llm.packing import pack_documents
from martlet.llm.quality import fit_quality, judge_quality
from martlet.llm.toxicity import fit_toxicity, score_toxicity
from martlet.llm.vector_codes import encode_vectors, fit_codebooks


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 256 to 2048 tokens, a row per piece."""
    return pack_documents(_table(spark, folder, "documents"), byte_ranks())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule failures and the classifier's verdict for every document."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs.select("doc_id", "text"), fit_quality(docs, _table(spark, folder, "labels"))).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words and benchmark items of shared ten-word windows."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that stands more than once in the documents, with its group."""
    return repeated_lines(_table(spark, folder, "documents"))


def _remainder(divisor: int) -> Column:
    """The split of documents into training and held-out rows: a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model and single-word probabilities of every document; a seventh of them is held out of the counts."""
    docs = _table(spark, folder, "documents")
    model = fit_classes(docs.where(F.coalesce(_remainder(7) != 2, F.lit(True))))
    return score_texts(docs, model).withColumn("held_out", F.coalesce(_remainder(7) == 2, F.lit(False)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them lend no label to the model."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(_remainder(3) != 1)))
    return scored.select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of the training."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs, fit_language(docs.where(_remainder(4) != 2)))
    return found.withColumn("held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the words that set them apart."""
    return source_divergence(_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook numbers in hex, with its error and that of all vectors of its label."""
    vectors = _table(spark, folder, "embeddings")
    books = fit_codebooks(vectors)
    coded = encode_vectors(vectors, books).select("vec_id", "label", "codes", "error").checkpoint()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its group of near duplicates."""
    return near_vectors(_table(spark, folder, "embeddings"))
