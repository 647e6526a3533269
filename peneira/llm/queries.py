"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as
``<name>.parquet``. Large outputs, such as token ids, are reported as digests; call the operators directly for the
full output.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.llm import bpe
from peneira.llm.alignment import Alignment, CorpusAlignment
from peneira.llm.html_extraction import main_text
from peneira.llm.jaccard_join import compute_similarity_classes
from peneira.llm.language_id import LanguageModel
from peneira.llm.lexical_search import rank_documents
from peneira.llm.line_dedup import remove_boilerplate
from peneira.llm.mixing import plan_mix
from peneira.llm.neighbours import nearest_neighbours
from peneira.llm.pii import BASE_KINDS, personal_data
from peneira.llm.quality_rules import calibrate_rules
from peneira.llm.token_files import TokenFiles
from peneira.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, UrlFilter
from peneira.operators.columns import create_small_dataframe
from peneira.sources.source import Source
from peneira.workspace import new_scratch_location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    return Source(f"{str(data_dir).rstrip('/')}/{name}.parquet").read(spark, spread)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 90% Jaccard similarity of their three-word shingles, and count each document's matches."""
    return compute_similarity_classes(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with total and per-kind counts."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    pii_df = read_table(spark, data_dir, "documents").select(
        "doc_id", personal_data("text").alias("found")
    )
    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size("found").cast("bigint").alias("n_spans"),
        F.size(filter_spans("secret", "login")).cast("bigint").alias("n_secret"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document, counting duplicate texts once."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(docs_df, count_as="n_removed_lines", copies_as_one=True)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 other embeddings by inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings", spread=False)
    return nearest_neighbours(
        embeddings_df.where(F.col("vec_id") % 20 == 0), embeddings_df, k=20
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as entropy-coded token files, read them back, and return each document's offset and checksum."""
    files = TokenFiles(new_scratch_location(spark, "token-files"))
    docs_df = read_table(spark, data_dir, "documents", spread=False)
    files.write(docs_df, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT)
    return files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip("text", tokenizer_path).alias("bpe")
    )
    return encoded_df.select(
        "doc_id",
        F.size("bpe.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("bpe.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents, then predict every document's language from its text."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    model = LanguageModel.train(docs_df.where(~is_held_out))
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    shares = F.transform(
        "found.mixture",
        lambda part: F.format_string("%s:%.3f", part["language"], part["share"]),
    )
    mixture = F.array_join(shares, ",").alias("mixture")
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        "found.score",
        mixture,
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages_df.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 5, 2 and 1, and return the number of words used per document."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language thresholds calibrated on the quality labels."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels", spread=False)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return (
        calibrate_rules(docs_df, labels_df)
        .verdicts()
        .select("doc_id", *count_columns, "base_failed", "kept", "failed_rules")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a blocklist (by default, the ``blocklist`` table)."""
    blocklist_df = (
        read_table(spark, data_dir, "blocklist", spread=False)
        if blocklist is None
        else blocklist
    )
    pages_df = read_table(spark, data_dir, "pages", spread=False).select(
        "page_id", "url"
    )
    return (
        UrlFilter.of(
            blocklist_df, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
        )
        .judge(pages_df)
        .drop("url")
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    items_df = read_table(spark, data_dir, "benchmark", spread=False)
    ranked_df = rank_documents(
        read_table(spark, data_dir, "documents"), items_df, k=50, query_id="item_id"
    )
    return ranked_df.withColumnRenamed("query_id", "item_id")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its links are in the corpus."""

    def hash_groups(alignment: Alignment) -> pa.StringArray:
        buffers = (groups.as_buffer() for groups in alignment.written_groups())
        return pa.array(
            [
                hashlib.sha256(groups).hexdigest() if groups.size else ""
                for groups in buffers
            ],
            pa.string(),
        )

    tokenizer_paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    return CorpusAlignment.of(
        read_table(spark, data_dir, "documents"),
        *tokenizer_paths,
        groups_sha256=hash_groups,
    ).documents()
