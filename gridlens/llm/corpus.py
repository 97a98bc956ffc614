"""Readers of the text tables.

``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``labels`` (doc_id, quality, toxic) are Parquet files or folders at
``<base_dir>/<name>.parquet``. Only the named columns are read, so further
columns of a table can't clash with those an operator adds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select(*DOCUMENT_COLUMNS)


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pages").select("page_id", "url", "html")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").select("doc_id", "quality")


def default_tokenizer() -> str:
    """The vocabulary the jobs encode with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
