"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages treat null
text as empty, return an empty DataFrame for empty input, and pass extra columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.llm.decontamination import drop_contaminated
from stageloom.llm.documents import sanitize_text
from stageloom.llm.jobs import (
    PIECE_MODEL_FILE,
    is_held_out,
    read_documents,
    get_tokenizer_path,
)
from stageloom.llm.piece_model import read_piece_model
from stageloom.llm.pieces import with_pieces
from stageloom.llm.quality import drop_low_quality, fit_quality_model
from stageloom.llm.simhash import drop_near_duplicates
from stageloom.runtime import scratch_scope
from stageloom.sources.inputs import Inputs
from stageloom.sources.store import TableStore


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all rows if there are no usable labels."""
    labels = Inputs(spark, sf_dir).read("labels").filter(~is_held_out(3))
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Each row is checked independently, regardless of its id."""
    return drop_contaminated(docs, Inputs(spark, sf_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids``, a token count, and a flag for whether decoding restores the text."""
    encoded_df = with_pieces(
        docs, read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    metrics = {
        "n_tokens": F.size("ids").cast("bigint"),
        "round_trips": F.col("decoded") == sanitize_text(),
    }
    return encoded_df.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``corpus/<stage>`` for the next stage to read.

    A stage's intermediate results are cleaned up as soon as its output is written.
    """
    store = TableStore(spark, out_dir)
    docs = read_documents(Inputs(spark, sf_dir))
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store.replace(f"corpus/{name}", stage(spark, docs, sf_dir))
    return docs
