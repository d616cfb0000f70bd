"""Tests for validating declared keys with different data types and column counts in one call."""

from stageloom.operators.declared_keys import validate_declared_keys
from stageloom.operators.frames import create_literal_df
from stageloom.operators.key_tests import Key, Reference


def test_validates_mixed_key_types_self_references_and_empty_tables(spark):
    staff_rows = [(1, None, "a", 1), (2, 1, "a", 2), (2, 9, "a", 2), (3, 9, None, 2)]
    desk_rows = [("1", 1.0, "a", 1), ("01", 2.5, "b", 1), ("x", None, "a", None)]
    tables = {
        "staff": create_literal_df(
            spark, staff_rows, "id int, boss bigint, site string, seat int"
        ),
        "desks": create_literal_df(
            spark,
            desk_rows,
            "`staff.code` string, share double, site string, seat bigint",
        ),
        "unused": create_literal_df(spark, [], "id int"),
    }
    staff_key = Key("staff", ("id",))
    seat_key = Key("staff", ("site", "seat"))
    empty_table_key = Key("unused", ("id",))
    references = [
        Reference(Key("staff", ("boss",)), staff_key),
        Reference(Key("desks", ("staff.code",)), staff_key),
        Reference(Key("desks", ("share",)), staff_key),
        Reference(Key("desks", ("site", "seat")), seat_key),
        Reference(Key("desks", ("seat",)), empty_table_key),
        Reference(empty_table_key, staff_key),
    ]
    assert sorted(
        map(
            tuple,
            validate_declared_keys(
                tables, [staff_key, seat_key, empty_table_key], references
            ).collect(),
        )
    ) == [
        ("desks", "foreign", "seat", 3, 1, 1, 2),
        ("desks", "foreign", "share", 3, 1, 2, 1),
        ("desks", "foreign", "site,seat", 3, 1, 2, 1),
        ("desks", "foreign", "staff.code", 3, 0, 3, 2),
        ("staff", "foreign", "boss", 4, 1, 2, 2),
        ("staff", "primary", "id", 4, 0, 3, 2),
        ("staff", "primary", "site,seat", 4, 1, 2, 2),
        ("unused", "foreign", "id", 0, 0, 0, 0),
        ("unused", "primary", "id", 0, 0, 0, 0),
    ]
