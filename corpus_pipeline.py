"""From raw documents to packed training sequences, in five stages that are each written before the next reads.

    spark-submit corpus_pipeline.py DATA OUT

Every stage processes full texts of any length and returns an empty table for empty input. All stages except the
last preserve their input columns, including any extra ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from broadsheet.llm.frames import stored
from broadsheet.llm.language import fit_languages, filter_by_language
from broadsheet.llm.line_dedup import drop_duplicate_lines
from broadsheet.llm.mixing import mixed_documents
from broadsheet.llm.packing import pack_pieces
from broadsheet.llm.queries import read_corpus_table
from broadsheet.llm.simhash import drop_near_duplicates
from broadsheet.llm.tokenizing import tokenize_documents
from broadsheet.llm.words import CHUNK_BYTES
from broadsheet.session import build_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot confidently classify.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang``. Duplicate rows are kept.
    """
    # Full texts are sent to Python workers from here on. Small Arrow batches limit their memory without affecting results.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES)
    return filter_by_language(docs, fit_languages(docs))


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left with no words and recompute ``n_chars``.

    Null and blank texts are unchanged. Duplicate rows count as one document and are kept or dropped together.
    """
    deduplicated_df = drop_duplicate_lines(docs)
    return (
        deduplicated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and blank texts form one group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights, downsampling any dominant source to its share.

    Null is treated as its own source, ties are broken by source name, and duplicate rows share one position.
    """
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token IDs, their checksum and its sequence position.

    A null or empty text yields one chunk with only the end-of-document token. Duplicate rows are packed separately.
    """
    return pack_pieces(tokenize_documents(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", first_lines),
    ("simhash_near_dedup", distinct_documents),
    ("source_mixing", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
