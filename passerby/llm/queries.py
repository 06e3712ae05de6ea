"""Ready-to-run reports that apply each corpus operator to a directory of tables.

The reports return counts and digests instead of full texts, so runs are cheap to compare. See each operator's
docstring for its rules and its handling of nulls, empty texts and duplicate rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from passerby.llm.decontamination import find_contamination
from passerby.llm.html_extraction import extract_main_text, learn_weights
from passerby.llm.jaccard_join import JaccardJoin
from passerby.llm.language_id import identify_languages, train_language_models
from passerby.llm.line_dedup import remove_repeated_lines
from passerby.llm.packing import pack
from passerby.llm.quality_rules import clean_lines
from passerby.llm.secret_scan import BASE_PATTERNS, scan_secrets
from passerby.llm.substring_dedup import remove_repeated_passages
from passerby.llm.tokenizing import tokenize
from passerby.llm.url_filter import Rule, filter_urls
from passerby.sources.tables import table_path

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize`` and add ``ids_crc32``. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark up their main content."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, learn_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin().components(_read_document_texts(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, and how many appear live or are widely copied examples.

    Each ``source`` is treated as an owner, and each of its documents as a repository. Base pattern spans cover the
    full match, so an assignment's span starts at the keyword. Other spans cover only the value.
    """

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def build_span(secret: Column, idx: Column) -> Column:
        start = when(secret.is_base, secret.match_start).otherwise(secret.start)
        return struct(
            start.alias("start"),
            idx.alias("place"),
            secret.kind.alias("kind"),
            secret.end.alias("end"),
        )

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, build_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_secrets("kind", pattern.kind) for pattern in BASE_PATTERNS],
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret.is_base)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("status", "live"),
        count_secrets("status", "example"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 13-grams seen in earlier documents, and hash the remaining text."""
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"[\x09-\x0D]\s*+| \s++", " "
    )
    return remove_repeated_passages(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier documents, and hash the remaining text."""
    return remove_repeated_lines(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    models = train_language_models(docs.filter(~is_held_out()))
    return identify_languages(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), models
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's link scores if no rule matches."""
    verdicts = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the filter after line-level cleaning."""
    return clean_lines(_read_document_texts(spark, data_dir)).drop("text", "clean_text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position after packing into 1,024-token training sequences."""
    return pack(
        tokenize_with_checksums(
            _read_document_texts(spark, data_dir), tokenizer_dir
        ).drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
