"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``run`` applies the stages to the landed ``documents`` table. Each stage reads
what the one before it has written, so an interrupted run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.llm.linededup import drop_shared_lines
from freightflow.llm.mixing import mix_sources
from freightflow.llm.nearcopies import near_copies
from freightflow.llm.packing import pack
from freightflow.llm.repetition import repetition
from freightflow.llm.storage import stored
from freightflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out very short documents and those that mostly repeat themselves."""
    return repetition(docs).where("repetition.kept").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that many documents share."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = near_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target; a document taken twice is in two rows."""
    return mix_sources(docs).withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, one row per piece."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
