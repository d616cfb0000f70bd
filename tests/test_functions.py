"""Tests for naming rules and value conversions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from stageloom.conventions import DEFAULTS, TABLE_RULES
from stageloom.functions import conversions, names, script_text
from stageloom.functions.logical_types import to_logical_type
from tests.datasets import MAX_KEY_PART, MIDNIGHT, DST_GAP_TIMESTAMP, version


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Return a helper that applies a column function to the keys of ``cases``, with ANSI mode on or off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_cases(column_fn, cases, *dtypes):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = session.createDataFrame(
            rows, ", ".join(f"v{i} {dtype}" for i, dtype in enumerate(dtypes))
        )
        values = (
            df.select(column_fn(*map(F.col, df.columns)))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        return dict(zip(cases, values, strict=True))

    return evaluate_cases


def test_table_rules_apply_in_order_and_strip_anchors(evaluate):
    cases = {
        "X_TYPES": "X_TYPE",
        "X_TYPES_FACT": "X_TYPES",
        "LOOKUP_A_LOOKUP": "A",
        "A_FACT_FK": "A",
        "A_FACT_B": "A_FACT_B",
        "RECRUITER": "RECRUITER",
        "ECRUITER_JOBS_VIEWS": "RECRUITER_JOB_VIEW",
        "users ": "users ",
        "COST$": "COST",
    }
    assert (
        evaluate(lambda name: names.apply_rules(name, TABLE_RULES), cases, "string")
        == cases
    )
    assert {name: names.rewrite_name(name, TABLE_RULES) for name in cases} == cases


def test_column_renames_match_whole_names_only(evaluate):
    cases = {
        "DATE_OF_BIRTH": "BIRTH_DATE",
        "DATE_OF_BIRTH$": "DATE_OF_BIRTH",
        "LAST_UPDATED_USER_ID": "LAST_UPDATED_USER_ID",
        "ECRUITER_ID": "RECRUITER_ID",
        "RECRUITER_ID": "RECRUITER_ID",
    }
    assert (
        evaluate(
            lambda name: names.standard_column_name(name, DEFAULTS), cases, "string"
        )
        == cases
    )


def test_source_match_key_uses_unicode_uppercase(evaluate):
    cases = {"Résumé_Id": "RÉSUMÉID", "Straße": "STRASSE", " a": " A"}
    assert evaluate(names.source_match_key, cases, "string") == cases


def test_load_ids_parse_as_epoch_seconds_or_null(evaluate):
    invalid_ids = [
        "",
        " 1",
        "1\n",
        "1.",
        ".5",
        "-1",
        "1e9",
        "1,5",
        "123456789012",
        "1.12345678",
        "١٢",
        None,
    ]
    cases = {
        "1768759285.833804": Decimal("1768759285.833804"),
        "0": 0,
        **dict.fromkeys(invalid_ids),
    }
    assert evaluate(conversions.load_number, cases, "string") == cases


def test_load_times_are_truncated_to_microseconds(evaluate):
    cases = {
        "0.9999999": datetime(1970, 1, 1, 0, 0, 0, 999999),
        "1741487400.000001": DST_GAP_TIMESTAMP.replace(tzinfo=None),
        "99999999999.9999999": datetime(5138, 11, 16, 9, 46, 39, 999999),
        "soon": None,
    }
    assert evaluate(conversions.load_time, cases, "string") == cases


def test_row_versions_are_unsigned(evaluate):
    cases = {
        version(2001): 2001,
        version(2**64 - 1): 2**64 - 1,
        b"\xff": 255,
        b"": None,
        b"\x00" * 9: None,
        None: None,
    }
    assert evaluate(conversions.version_number, cases, "binary") == cases


def test_surrogate_keys_preserve_precision_or_are_null(evaluate):
    cases = {
        (1, 9007199255): 9007199255 * 10**12 + 1,
        (MAX_KEY_PART, MAX_KEY_PART): 10**24 - 1,
        (0, 0): 0,
        (-1, 1): None,
        (1, 10**12): None,
        (2**63 - 1, -(2**63)): None,
        (None, 1): None,
    }
    assert evaluate(conversions.surrogate_key, cases, "bigint", "bigint") == cases


def test_date_and_time_of_day_use_utc(evaluate):
    before_epoch = datetime.fromisoformat("1969-12-31T23:59:59.999999Z")
    date_cases = {
        MIDNIGHT: date(2025, 1, 2),
        DST_GAP_TIMESTAMP: date(2025, 3, 9),
        before_epoch: date(1969, 12, 31),
    }
    assert evaluate(conversions.utc_date, date_cases, "timestamp") == date_cases
    time_of_day_cases = {
        MIDNIGHT: False,
        DST_GAP_TIMESTAMP: True,
        before_epoch: True,
        None: None,
    }
    assert (
        evaluate(conversions.has_time_of_day, time_of_day_cases, "timestamp")
        == time_of_day_cases
    )


def test_surrogate_key_sql_round_trips(evaluate):
    sql_by_parts = evaluate(
        script_text.surrogate_text,
        [("JOB_ID", "USER_ID"), ("A + B", '%s,"C"')],
        "string",
        "string",
    )
    assert (
        sql_by_parts["JOB_ID", "USER_ID"]
        == "(USER_ID * 1000000000000 + JOB_ID)::NUMERIC(24,0)"
    )
    assert all(
        script_text.parse_surrogate_parts(sql) == parts
        for parts, sql in sql_by_parts.items()
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (LongType(), ("NUMBER", 19, 0)),
        (ShortType(), ("NUMBER", 10, 0)),
        (DecimalType(12, 2), ("NUMBER", 12, 2)),
        (FloatType(), ("FLOAT", None, None)),
        (TimestampNTZType(), ("TIMESTAMP_NTZ", None, None)),
        (ArrayType(StringType()), ("VARIANT", None, None)),
    ],
)
def test_logical_types(data_type, expected):
    assert to_logical_type(data_type) == expected
