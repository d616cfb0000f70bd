"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and benchmark contamination."""

import corpus_pipeline
from stageloom.sources.store import TableStore
from tests.llm.corpus import make_df, text, with_conflicting_columns

CLEAN = {number: text(number, 40 + number) for number in range(120)}
JUNK_TEXTS = {
    number: text(number, 60).upper().replace(" ", "!! ") for number in range(200, 260)
}
LONG_TEXT = text(1000, 100_000)
BENCHMARK_TEXT = text(2000, 30)


def write_inputs(spark, data_dir, rows):
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "score", "fingerprint", "document", "ids"
    )
    labels = [
        *((doc_id, 1) for doc_id in CLEAN),
        *((doc_id, 0) for doc_id in JUNK_TEXTS),
        (None, None),
    ]
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    make_df(spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return docs_df


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    dedup_cases = [
        (300, CLEAN[7]),
        (301, LONG_TEXT),
        (302, f"{LONG_TEXT} more"),
        (3, CLEAN[3]),
        (None, text(3000, 50)),
    ]
    contaminated_row = (
        400,
        f"{text(400, 80)} {BENCHMARK_TEXT.replace(BENCHMARK_TEXT.split()[9], 'other')}",
    )
    docs_df = write_inputs(
        spark,
        tmp_path,
        [
            *CLEAN.items(),
            *JUNK_TEXTS.items(),
            *dedup_cases,
            contaminated_row,
            (500, None),
            (501, ""),
        ],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "out"))
    stage_dfs = [store.read(f"corpus/{name}") for name, _ in corpus_pipeline.STAGES]

    def collect_ids(df):
        return sorted(
            -1 if doc_id is None else doc_id
            for (doc_id,) in df.select("doc_id").collect()
        )

    blank_ids = [doc_id for doc_id in collect_ids(stage_dfs[0]) if doc_id >= 500]
    assert blank_ids in ([], [500, 501])
    assert collect_ids(stage_dfs[0]) == sorted(
        [-1, *CLEAN, 3, 300, 301, 302, 400, *blank_ids]
    )
    assert collect_ids(stage_dfs[1]) == [-1, *CLEAN, 301, 400, *blank_ids[:1]]
    assert (
        collect_ids(stage_dfs[2])
        == collect_ids(result_df)
        == [-1, *CLEAN, 301, *blank_ids[:1]]
    )
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    assert result_df.filter(
        "NOT round_trips OR n_tokens <> size(ids) OR score <> 'own score'"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
