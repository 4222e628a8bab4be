"""Queries of the corpus operators over the landed tables.

Every function takes the session and the folder that holds the tables as
``<root>/<table>.parquet``, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightflow.llm.centroids import cluster_vectors
from freightflow.llm.chunks import drop_repeated_chunks
from freightflow.llm.columns import filled, word_count
from freightflow.llm.fingerprint import fingerprint, likeness, to_hex
from freightflow.llm.languages import learn_languages
from freightflow.llm.linededup import drop_shared_lines
from freightflow.llm.maintext import main_text
from freightflow.llm.mixing import mix_sources
from freightflow.llm.nearcopies import near_copies
from freightflow.llm.neighbours import with_next
from freightflow.llm.packing import pack
from freightflow.llm.repeats import remove_repeats
from freightflow.llm.repetition import repetition
from freightflow.llm.resampling import importance_sample
from freightflow.sources.tables import read_table


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited text that ends like the next
    document, with the likeness of the document to both. A document without an id has
    no next one, so all but its own fingerprint is null."""
    docs = read_table(spark, root, "documents").select("doc_id", filled("text").alias("text"))
    printed = docs.withColumn("print", fingerprint("text"))
    edited = F.concat(F.expr("left(text, char_length(text) - int(floor(char_length(text) / 2)))"), F.expr("left(next.text, int(floor(char_length(text) / 2)))"))
    rows = with_next(printed, columns=("text", "print")).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "print", F.col("next.print").alias("next_print"), edited.alias("edited")
    )
    rows = rows.withColumn("edited_print", F.when(F.col("edited").isNotNull(), fingerprint("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        to_hex(F.col("print")).alias("fingerprint"),
        to_hex(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 4096, one row per piece."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shared_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more documents share."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "lines.n_lines", F.col("lines.n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    )


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repetition(docs).select("doc_id", "repetition.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(filled("text")).alias("words"))
    sized = mix_sources(docs, size=F.col("words"))
    return sized.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).cast("long").alias("taken")
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, and the one to keep of each."""
    return near_copies(read_table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that repeat; in
    ``text``, characters that a cut went through are replaced by a mark."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def repeated_chunks_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand in earlier documents."""
    return drop_repeated_chunks(read_table(spark, root, "documents").select("doc_id", "text"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, with what identifies and measures the clustering."""
    vectors, clusters = cluster_vectors(read_table(spark, root, "embeddings"))
    # One row per cluster, so at most as many as there are centroids.
    named = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.try_sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return vectors.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn in the likeness of the benchmark texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return importance_sample(docs, read_table(spark, root, "benchmark"))
