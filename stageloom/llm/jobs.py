"""Corpus jobs that read the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables from a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.errors import MissingInputError
from stageloom.llm.decontamination import build_contamination_report
from stageloom.llm.language_model import fit_language_model, with_model_scores
from stageloom.llm.licenses import scan_licenses
from stageloom.llm.piece_model import read_piece_model
from stageloom.llm.pieces import with_pieces
from stageloom.llm.quality import fit_quality_model, with_quality
from stageloom.llm.simhash import find_near_duplicate_groups
from stageloom.llm.url_filter import build_rule_index, classify_urls
from stageloom.operators.frames import create_literal_df
from stageloom.sources.inputs import Inputs

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Default URL rules as (verdict, host, path) tuples.
DEFAULT_URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file on the submitting machine. The directory defaults to ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_documents(inputs: Inputs) -> DataFrame:
    """Read the documents. Repartition a single file across all cores, as it may be one row group read by one task."""
    docs = inputs.read("documents")
    parallelism = inputs.spark.sparkContext.defaultParallelism
    return docs.repartition(parallelism) if inputs.is_single_file("documents") else docs


def is_held_out(fold_count: int) -> Column:
    """Return whether a document is in the fold held out from training. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document declares, so documents that prohibit training can be filtered out."""
    return scan_licenses(read_documents(Inputs(spark, data_dir)))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = DEFAULT_URL_RULES,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    index = build_rule_index(
        create_literal_df(spark, rules, "verdict string, host string, path string")
    )
    return classify_urls(Inputs(spark, data_dir).read("pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on 80% of the corpus."""
    docs = read_documents(Inputs(spark, data_dir)).select(
        "doc_id", "text", is_held_out(5).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_model_scores(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its group of exact and near duplicates."""
    return find_near_duplicate_groups(read_documents(Inputs(spark, data_dir)))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests for comparing runs."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return with_pieces(read_documents(Inputs(spark, data_dir)), model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the labels for evaluation."""
    inputs = Inputs(spark, data_dir)
    docs = read_documents(inputs)
    model = fit_quality_model(docs, inputs.read("labels").filter(~is_held_out(3)))
    return with_quality(docs, model).select(
        "doc_id", is_held_out(3).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for some word substitutions."""
    inputs = Inputs(spark, data_dir)
    return build_contamination_report(read_documents(inputs), inputs.read("benchmark"))
