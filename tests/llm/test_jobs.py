"""End-to-end tests for the corpus jobs on the sample dataset."""

import hashlib
import subprocess
import sys
import zlib

import pytest
import sentencepiece
from pyspark import cloudpickle

from stageloom import cli
from stageloom.llm import jobs
from stageloom.llm.equivalent_sql import BASE_SCORES_SQL, URL_VERDICTS_SQL
from stageloom.llm.license_templates import STANDARD_NOTICES
from stageloom.llm.words import TokenizedTexts
from tests.llm.corpus import collect_by_key
from tests.support import as_multiset, collect_distinct


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        zip(
            *sample.sql("SELECT doc_id, text FROM documents").to_pydict().values(),
            strict=True
        )
    )


def run(job, sample):
    return job(sample.spark, str(sample.data_dir))


def test_url_verdicts_match_reference_sql(sample):
    assert as_multiset(run(jobs.url_verdicts, sample)) == as_multiset(
        sample.sql(URL_VERDICTS_SQL)
    )


def test_base_scores_match_reference_sql_and_model_beats_baseline_on_held_out_texts(
    sample,
):
    scores_df = run(jobs.language_model_scores, sample)
    assert (
        scores_df.filter("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.8
    )
    rows_by_id = collect_by_key(scores_df.drop("score"))
    expected = {
        row["doc_id"]: pytest.approx(row)
        for row in sample.sql(BASE_SCORES_SQL).to_pylist()
    }
    assert {doc_id: row.asDict() for doc_id, row in rows_by_id.items()} == expected


def test_license_scan_matches_substring_search(sample, texts):
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in STANDARD_NOTICES
        if notice in text
    }
    assert (
        collect_distinct(
            run(jobs.license_scan, sample).filter("containment = 1"),
            "doc_id",
            "license_id",
        )
        == expected
        != set()
    )


def test_piece_digests_match_sentencepiece(sample, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=jobs.get_tokenizer_path(jobs.PIECE_MODEL_FILE)
    )
    expected = set()
    for doc_id, token_ids in zip(
        texts, tokenizer.encode(list(texts.values())), strict=True
    ):
        hash_inputs = ",".join(map(str, token_ids)), tokenizer.decode(token_ids)
        expected.add(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert set(as_multiset(run(jobs.piece_digests, sample))) == expected


def test_quality_predictions_are_accurate_on_held_out_labels(sample):
    predictions = collect_by_key(run(jobs.quality_scores, sample))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = [
        label
        for label in sample.sql("FROM labels").to_pylist()
        if predictions[label["doc_id"]].held_out
    ]
    assert sum(
        predictions[label["doc_id"]].predicted == label["quality"] for label in labels
    ) >= 0.97 * len(labels)


def test_exact_duplicates_share_a_simhash_group(sample, texts):
    rows_by_id = collect_by_key(run(jobs.simhash_groups, sample))
    assert len(
        {(text, rows_by_id[doc_id].component_id) for doc_id, text in texts.items()}
    ) == len(set(texts.values()))


def test_documents_containing_benchmark_items_are_contaminated(sample, texts):
    items = [
        " ".join(item.lower().split())
        for item in sample.sql("FROM benchmark")["text"].to_pylist()
    ]
    normalized_texts = {
        doc_id: " ".join(text.lower().split()) for doc_id, text in texts.items()
    }
    expected_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    report = collect_by_key(run(jobs.benchmark_contamination, sample))
    assert (
        {doc_id for doc_id in texts if report[doc_id].contaminated}
        == expected_ids
        != set()
    )


def test_job_runs_from_cli(sample, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: sample.spark)
    assert (
        cli.main(["url_verdicts", str(sample.data_dir)], cli.discover_jobs([jobs])) == 0
    )
    assert "verdict" in capsys.readouterr().out


def test_pickled_task_code_runs_without_package_installed():
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).of(pyarrow.array(['a b a'])).codes)"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(TokenizedTexts),
        capture_output=True,
    )
    assert worker.stdout == b"[0 1 0]\n", worker.stderr
