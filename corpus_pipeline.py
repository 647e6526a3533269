"""Turn raw documents into training tokens: filter, remove boilerplate, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Its result is
checkpointed as Parquet on shared storage and read back, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the input schema, including any extra columns, and return empty output for empty
input. See the operators' docstrings for how nulls, ties and duplicate rows are handled.

    python corpus_pipeline.py --data-dir DATA --work-dir WORK --output TOKENS
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.llm import bpe
from peneira.llm.corpus import eager_shuffle_cleanup, text_or_empty
from peneira.llm.jaccard_join import drop_near_duplicates
from peneira.llm.line_dedup import remove_boilerplate
from peneira.llm.mixing import plan_mix
from peneira.llm.quality_rules import calibrate_rules
from peneira.llm.quality_signals import MIN_WORDS
from peneira.llm.queries import (
    BYTE_TOKENIZER,
    SOURCE_WEIGHTS,
    read_table,
    tokenizer_file,
)
from peneira.session import build_session
from peneira.sinks.staging import run_once, stage_rows
from peneira.storage import Location
from peneira.workspace import new_scratch_location

log = logging.getLogger(__name__)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with quality rules calibrated on the labels table. Null and very short texts are dropped."""
    return calibrate_rules(
        docs, read_table(spark, data_dir, "labels", spread=False)
    ).kept_documents()


def strip_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines found in five or more sources, drop documents left too short, and recompute ``n_chars``.

    If an article appears in that many sources, verbatim or edited, its most complete copy is kept and loses only
    the lines that five sources share in unrelated documents. Duplicates of any other text count as one source.
    The minimum length is the same as in the quality rules, so a copy reduced to its byline is dropped, for example.
    """
    stripped = remove_boilerplate(
        docs,
        drop_emptied=True,
        min_words=MIN_WORDS,
        keep_originals=True,
        copies_as_one=True,
    )
    return stripped.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents to match the target source weights. Each document appears zero to three times."""
    return plan_mix(docs, SOURCE_WEIGHTS).whole_documents()


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and flag whether they decode back to its text. Null text yields no ids."""
    encoded = docs.withColumn(
        "bpe", bpe.round_trip("text", tokenizer_file(BYTE_TOKENIZER))
    )
    n_tokens = F.size("bpe.ids").cast("bigint").alias("n_tokens")
    round_trips = (F.col("bpe.decoded") == text_or_empty("text")).alias("round_trips")
    return encoded.select("doc_id", "lang", "source", "bpe.ids", n_tokens, round_trips)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def _write_stage(stage: Callable[[], DataFrame], folder: Location) -> dict:
    stage_df = stage()
    with eager_shuffle_cleanup(folder.spark):
        return {"n_rows": stage_rows(folder, stage_df).n_rows}


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``.

    With a shared ``work_dir``, stage outputs persist after the application exits, and an interrupted run resumes
    after its last completed stage. Use a new ``work_dir`` whenever the input documents change.
    """
    work_location = (
        Location(spark, work_dir) if work_dir else new_scratch_location(spark, "corpus")
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder, metrics = run_once(
            work_location / name,
            partial(_write_stage, partial(stage, spark, docs, data_dir)),
        )
        log.info("%s gave %d rows", name, metrics["n_rows"])
        docs = spark.read.parquet(folder.uri)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps finished stages, so that a rerun resumes",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the token ids to as Parquet",
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, arguments.data_dir, arguments.work_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    logging.basicConfig()
    log.setLevel(logging.INFO)
    main()
