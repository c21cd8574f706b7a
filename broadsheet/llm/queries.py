"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, size

from broadsheet.llm.capture_index import build_capture_index
from broadsheet.llm.language import fit_languages, identify_languages
from broadsheet.llm.line_dedup import find_duplicate_lines
from broadsheet.llm.masked_lm import fit_masked_model, score_documents
from broadsheet.llm.mixing import mix_sources
from broadsheet.llm.packing import pack_pieces
from broadsheet.llm.pivot_search import build_index, search
from broadsheet.llm.simhash import near_duplicate_groups
from broadsheet.llm.tokenizing import tokenize_documents
from broadsheet.llm.warc import read_archives, write_archives
from broadsheet.sources.tables import table_path
from broadsheet.storage.scratch import scratch_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from ``data_dir``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the masked language model on all documents and score each one."""
    docs = read_corpus_table(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without near duplicates of earlier lines, plus the removed line numbers."""
    deduplicated = find_duplicate_lines(read_corpus_table(spark, data_dir))
    removed_lines = array_join(col("removed_lines").cast("array<string>"), ",")
    return deduplicated.withColumns(
        {"n_removed": size("removed_lines"), "removed_lines": removed_lines}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix where no source dominates."""
    return mix_sources(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 1,024-token sequence."""
    pieces = tokenize_documents(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% ``held_out`` split is excluded from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC files, read them back, and return the merged index of their records."""
    warc_dir = scratch_folder(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    index = build_capture_index(read_archives(spark, warc_dir, with_payload=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "capture_number", "position")
