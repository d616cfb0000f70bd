"""Test how the text operators handle invalid UTF-8."""

import pytest
from pyspark.sql import functions as F

from stageloom.llm.count_tree import read_ranks
from stageloom.llm.decontamination import build_contamination_report
from stageloom.llm.jobs import BYTE_RANKS_FILE, PIECE_MODEL_FILE, get_tokenizer_path
from stageloom.llm.piece_model import read_piece_model
from stageloom.llm.pieces import with_pieces
from stageloom.llm.simhash import simhash
from stageloom.llm.token_counts import with_count_trees
from stageloom.llm.winnowing import with_fingerprints

OPERATORS = {
    "pieces": lambda df: with_pieces(
        df, read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    ),
    "token_counts": lambda df: with_count_trees(
        df, read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    ),
    "simhash": lambda df: df.select(simhash(F.col("text"))),
    "winnowing": with_fingerprints,
    "decontamination": lambda df: build_contamination_report(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_invalid_utf8_byte_is_treated_as_replacement_character(spark, operator):
    # The text is deliberately corrupted for the test.
    docs_df = spark.range(2).selectExpr(
        "1L AS doc_id", "'a b c d e' || string(if(id = 0, X'FF', X'EFBFBD')) AS text"
    )
    corrupted_row, repaired_row = OPERATORS[operator](docs_df).drop("text").collect()
    assert corrupted_row == repaired_row
