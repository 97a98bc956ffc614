"""The training-text pipeline: from stored documents to packed token sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept. ``run`` lands every stage's result as Parquet in the session's
shared folder and reads it back for the next one, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import corpus, mixture, near_dups, packing, quality_cnn, quality_rules
from gridlens.session import job_folder
from gridlens.sources.sinks import land


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return quality_rules.keep_good(docs.select(*corpus.DOCUMENT_COLUMNS))


def apply_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels takes for bad."""
    return quality_cnn.keep_good(docs.select(*corpus.DOCUMENT_COLUMNS),
                                 corpus.labels(spark, base_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dups.keep_one_of_each(docs, job_folder(spark, "near-duplicates"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw documents to the target weights; one used in two epochs gives two rows."""
    mixed = mixture.mix_documents(docs, job_folder(spark, "mixture"), mixture.Mix(),
                                  corpus.default_tokenizer())
    return mixed.select(*corpus.DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of equal length, as the pieces of the documents in them."""
    return packing.pack(docs, job_folder(spark, "packing"), corpus.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = corpus.documents(spark, base_dir)
    folder = job_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = land(stage(spark, docs, base_dir), f"{folder}/stage-{number}")
    return docs
