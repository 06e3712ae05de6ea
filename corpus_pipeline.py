"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <input directory> <output directory>

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages except the last return only the ``documents`` columns. Every stage processes texts
without truncation, handles nulls and duplicate rows as documented, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from passerby.llm.decontamination import drop_contaminated, find_contamination
from passerby.llm.jaccard_join import JaccardJoin
from passerby.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_models,
)
from passerby.llm.line_dedup import remove_repeated_lines
from passerby.llm.packing import assemble_sequences, pack
from passerby.llm.queries import tokenize_with_checksums, is_held_out, read_corpus_table
from passerby.session import build_session
from passerby.storage import IterationCheckpointer, temporary_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the documents' own labels and drop documents with no identifiable language.

    Texts are dropped if they are null, contain no letters, tie between languages or are not compressed by any model.
    Without labeled training data, all rows are dropped. Remaining rows are unchanged, whether or not ``lang`` is
    set. Duplicate rows are kept or dropped together.
    """
    models = train_language_models(docs.filter(~is_held_out()))
    return filter_by_language(identify_languages(docs, models)).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line only in its first document, and update ``n_chars`` where the text changed.

    Rows with no words left after line removal are dropped, since they would be packed as a lone end-of-document
    token. Texts that were already null or blank are unchanged. Rows with the same id are not deduplicated against
    each other.
    """
    deduplicated_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = deduplicated_df.filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn(
        "n_chars", expr("IF(n_dropped > 0, length(text), n_chars)")
    ).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, and one copy of identical rows.

    Texts without words never count as duplicates and are kept. Null ids sort last within a group.
    """
    return JaccardJoin().deduplicate(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Nothing is dropped if the benchmark is empty.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark_df)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1,024-token sequence.

    A null or empty text produces a single end-of-document token.
    """
    return pack(tokenize_with_checksums(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, one Parquet row each"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
