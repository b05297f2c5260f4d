"""Raw documents to packed training windows, stage by stage.

Each stage takes the documents that the stage before it kept and returns the
same columns; the last returns the packed pieces. `run` writes every stage's
result under the shared checkpoint folder and reads it again, so a stage that
fails is repeated alone and no plan spans two stages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import queries
from martlet.llm.decontamination import drop_contaminated
from martlet.llm.lines import drop_repeated_lines
from martlet.llm.near_duplicates import drop_near_duplicates
from martlet.llm.packing import pack_documents
from martlet.llm.quality import fit_quality, judge_quality


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier fitted on the labelled ones."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # set aside, so that columns named as the judgement's own come back as they were
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    aside = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_others")
    judged = judge_quality(docs.select("doc_id", "text", aside), model).where("kept")
    return judged.select(*[F.col(f"_others.`{c}`").alias(c) if c in others else c for c in docs.columns])


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus."""
    return drop_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of context windows that hold the documents' tokens."""
    return pack_documents(docs, queries.byte_ranks())


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", keep_first_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("the pipeline keeps its stages in the shared folder that spark.checkpoint.dir names; set it")
    folder = f"{folder.rstrip('/')}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
