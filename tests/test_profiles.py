"""Tests that compare exact profiles with plain Python results, and estimates with exact values."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from stageloom.operators import containment, estimates, profiling
from stageloom.operators.key_tests import Key
from stageloom.sources.inputs import warehouse_name
from tests.support import collect_dict

QUALIFIED_COLUMN_EXPR = "table_name || '.' || column_name"


def read_raw_columns(dataset):
    tables = {
        warehouse_name(path.stem): pq.read_table(path)
        for path in dataset.data_dir.glob("raw_*.parquet")
    }
    return {
        f"{name}.{column.upper()}": table[column].to_pylist()
        for name, table in tables.items()
        for column in table.column_names
    }


def distinct_count(values):
    return len({value if value == value else "NaN" for value in values} - {None})


@pytest.fixture(params=["sample", "tangled"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_column_profile(dataset):
    expected = {
        name: (
            len(values),
            values.count(None),
            distinct_count(values),
            max(
                (len(value) for value in values if isinstance(value, (str, bytes))),
                default=None,
            ),
        )
        for name, values in read_raw_columns(dataset).items()
    }
    metrics_expr = "struct(row_count, null_count, distinct_count, max_length)"
    assert (
        collect_dict(
            dataset.run("column_data_profile"), QUALIFIED_COLUMN_EXPR, metrics_expr
        )
        == expected
    )


def test_column_profile_normalizes_signed_zeros_and_distinguishes_invalid_utf8_bytes(
    spark,
):
    df = spark.sql(
        """VALUES (0D, X'FE', array('a, b')), (-0D, X'FF', array('a', 'b')), (double('NaN'), NULL, NULL)
        AS t(number, bytes, nested)"""
    )
    counts = collect_dict(
        profiling.profile_columns({"T": df}), "column_name", "distinct_count"
    )
    assert counts == {"NUMBER": 2, "BYTES": 2, "NESTED": 2}


def test_cardinality_estimates(dataset):
    actual = collect_dict(
        dataset.run("approx_column_cardinality"),
        QUALIFIED_COLUMN_EXPR,
        "struct(filled_count, approx_distinct)",
    )
    assert actual == {
        name: (
            len(values) - values.count(None),
            pytest.approx(distinct_count(values), rel=0.05, abs=2),
        )
        for name, values in read_raw_columns(dataset).items()
    }


def test_hot_key_estimates(dataset):
    hot_keys = defaultdict(dict)
    for row in dataset.run("approx_hot_keys").collect():
        hot_keys[f"{row.table_name}.{row.column_name}"][row.key_value] = row.approx_rows
    for name, values in read_raw_columns(dataset).items():
        if name.startswith(
            ("JOB_APPLICATIONS.", "APPLICATION_EVENT_FACT.")
        ) and name.endswith(("JOB_ID", "USER_ID")):
            counts = Counter(value for value in values if value is not None)
            total = counts.total()
            assert {
                value for value, count in counts.items() if count >= 0.01 * total
            } <= hot_keys[name].keys()
            for value, estimate in hot_keys[name].items():
                assert counts[value] >= 0.005 * total
                assert abs(estimate - counts[value]) <= 0.005 * total


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 2 = 1 THEN NULL WHEN id % 200 = 0 THEN -1 ELSE id END AS k"
    )
    hot_keys = collect_dict(
        estimates.estimate_hot_keys(df, ["k"], 0.01), "key_value", "approx_rows"
    )
    assert hot_keys == {-1: pytest.approx(2000, abs=1000)}


def test_lag_quantiles(dataset):
    lags_by_date = defaultdict(list)
    for loaded_at, occurred_at in dataset.run("stage_application_events")[
        "_dlt_load_id_at", "occurred_at"
    ].collect():
        if loaded_at and occurred_at:
            bisect.insort(
                lags_by_date[loaded_at.date()],
                (loaded_at - occurred_at) // timedelta(microseconds=1) / 1e6,
            )
    actual = dataset.run("approx_load_lag").collect()
    assert {row.load_date: row.row_count for row in actual} == {
        day: len(lags) for day, lags in lags_by_date.items()
    }
    for day, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                lags_by_date[day][min_rank - 1]
                <= estimate
                <= lags_by_date[day][max_rank - 1]
            )


def test_containment_estimates_match_exact_ratios(dataset):
    key_expr = "struct(table_name, column_name, parent_table)"
    exact = collect_dict(dataset.run("reference_discovery"), key_expr, "containment")
    estimated = collect_dict(
        dataset.run("approx_reference_overlap"), key_expr, "approx_containment"
    )
    assert estimated == pytest.approx(exact, abs=0.05)


def test_containment_is_estimated_for_low_and_high_cardinality_columns(spark):
    tables = {
        "PARENT": spark.range(300_000),
        "CHILD": spark.range(200_000).selectExpr(
            "id * 5 AS wide_id",
            "if(id < 10, id, -1) AS narrow_id",
            "bigint(NULL) AS unused_id",
        ),
    }
    containment_df = containment.estimate_containment(
        tables, containment.find_id_columns(tables), [Key("PARENT", ("id",))]
    )
    assert collect_dict(containment_df, "column_name", "approx_containment") == {
        "WIDE_ID": pytest.approx(0.3, abs=0.05),
        "NARROW_ID": pytest.approx(10 / 11),
        "UNUSED_ID": None,
    }


def test_containment_supports_more_than_64_columns(spark):
    child_df = spark.range(100).selectExpr(
        *(f"id + {offset} AS c{offset}_id" for offset in range(70))
    )
    tables = {"PARENT": spark.range(100), "CHILD": child_df}
    containment_df = containment.measure_containment(
        tables, containment.find_id_columns(tables), [Key("PARENT", ("id",))]
    )
    assert collect_dict(containment_df, "column_name", "shared_values") == {
        f"C{offset}_ID": 100 - offset for offset in range(70)
    }


def test_timestamp_screening_samples_enough_values_from_sparse_columns(spark):
    df = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(86400 * (id % 9)) AS dates",
        "timestamp_seconds(if(id % 4 = 0, 1, 0)) AS mixed",
        "timestamp_seconds(CASE WHEN id = 7 THEN 1 WHEN id < 100 THEN 0 END) AS sparse",
        "timestamp(NULL) AS unused",
    )
    assert collect_dict(
        estimates.screen_timestamps(df),
        "column_name",
        "struct(time_share, needs_full_scan)",
    ) == {
        "DATES": (0, True),
        "MIXED": (pytest.approx(0.25, abs=0.03), False),
        "SPARSE": (0.01, False),
        "UNUSED": (0, True),
    }


def test_timestamp_screening_matches_exact_profile(dataset):
    exact = collect_dict(
        dataset.run("timestamp_profile"),
        QUALIFIED_COLUMN_EXPR,
        "has_time_count / greatest(total_rows, 1)",
    )
    assert collect_dict(
        dataset.run("sampled_date_only_screen"), QUALIFIED_COLUMN_EXPR, "time_share"
    ) == pytest.approx(exact, abs=0.03)


def test_timestamp_profile_is_empty_without_timestamp_columns(spark):
    assert profiling.profile_timestamps(spark.range(3)).isEmpty()
