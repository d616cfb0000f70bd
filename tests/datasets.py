"""Builders for small test datasets. All names and rows are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stageloom.functions.logical_types import to_logical_type
from stageloom.sources.schemas import DECLARED_SCHEMAS

JANUARY_LOAD = "1736000000.5"
FEBRUARY_LOAD = "1739000000.1234567"
MAY_LOAD = "1747000000"
MIDNIGHT = datetime(2025, 1, 2, tzinfo=UTC)
# An instant whose UTC wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1, tzinfo=UTC)
MAX_KEY_PART = 10**12 - 1


def version(number: int) -> bytes:
    return number.to_bytes(8, "big")


def write_table(path: Path, input_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the declared schema of ``input_name``. Missing data columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(DECLARED_SCHEMAS[input_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"_dlt_load_id": JANUARY_LOAD, **row} for row in rows], schema
        ),
        path,
    )


def to_upper_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).upper()


class DatabaseBuilder:
    """Builds the source catalog, warehouse catalog and raw rows. Tables are given as ``schema.Name`` in source casing."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def add(self, input_name: str, **row: object) -> None:
        self.rows[input_name].append(row)

    def source_table(self, table: str, columns: Iterable[str] = ()) -> None:
        self.add("src_tables", **_parse_table_name(table))
        for column in columns:
            self.add("src_columns", **_parse_table_name(table), column_name=column)

    def warehouse_table(
        self, table: str, columns: dict[str, str], **metadata: object
    ) -> None:
        self.add(
            "wh_tables",
            **{
                **_parse_table_name(table),
                "table_type": "BASE TABLE",
                "created": MIDNIGHT,
                **metadata,
            },
        )
        for position, (column, data_type) in enumerate(columns.items(), start=1):
            scale = 0 if data_type == "NUMBER" else None
            column_metadata = {
                "data_type": data_type,
                "numeric_scale": scale,
                "ordinal_position": position,
            }
            self.add(
                "wh_columns",
                **_parse_table_name(table),
                column_name=column,
                **column_metadata,
            )

    def table(
        self,
        table: str,
        columns: str,
        primary_key: str = "",
        unreplicated: str = "",
        **metadata: object,
    ) -> None:
        """Add a replicated table. ``columns`` is a space-separated list of ``Name[:TYPE]``; the default type is NUMBER."""
        schema, name = table.split(".")
        column_types = {
            column: data_type or "NUMBER"
            for column, _, data_type in (
                spec.partition(":") for spec in columns.split()
            )
        }
        warehouse_columns = {
            to_upper_snake_case(column): data_type
            for column, data_type in column_types.items()
        }
        self.source_table(table, [*column_types, *unreplicated.split()])
        warehouse_table = f"LIVEDB_{schema.upper()}.{to_upper_snake_case(name)}"
        self.warehouse_table(
            warehouse_table, {"_DLT_LOAD_ID": "TEXT", **warehouse_columns}, **metadata
        )
        if primary_key:
            self.constraint(table, f"PK_{name}", "PRIMARY KEY", primary_key.split())
            self.index(table, f"PK_{name}", "1", "1")

    def constraint(
        self, table: str, name: str, constraint_type: str, columns: Sequence[str]
    ) -> None:
        identifiers = {
            **_parse_table_name(table),
            **_constraint_fields(table, name),
            "table_catalog": "Live",
        }
        self.add(
            "src_constraints",
            **identifiers,
            constraint_type=constraint_type,
            is_deferrable="NO",
            initially_deferred="NO",
        )
        for position, column in enumerate(columns, start=1):
            self.add(
                "src_key_columns",
                **identifiers,
                column_name=column,
                ordinal_position=position,
            )

    def link(
        self, table: str, name: str, columns: str, referenced_constraint: str | None
    ) -> None:
        self.constraint(table, name, "FOREIGN KEY", columns.split())
        schema, index_name = (
            referenced_constraint.split(".") if referenced_constraint else (None, None)
        )
        reference_fields = {
            "unique_constraint_schema": schema,
            "unique_constraint_name": index_name,
        }
        self.add(
            "src_references", **_constraint_fields(table, name), **reference_fields
        )

    def index(
        self,
        table: str,
        name: str,
        is_unique: str,
        is_primary: str,
        pk_name: str = "NULL",
    ) -> None:
        fields = (*table.split("."), name, is_unique, is_primary, "CLUSTERED", pk_name)
        self.line(
            ",".join(
                '"' + field.replace('"', '""') + '"' if "," in field else field
                for field in fields
            )
        )

    def line(self, text: str | None) -> None:
        self.add(
            "src_index_lines",
            line_id=len(self.rows["src_index_lines"]) + 1,
            file_name="export.csv",
            line=text,
        )

    def write(self, data_dir: Path) -> Path:
        for input_name in DECLARED_SCHEMAS:
            write_table(
                data_dir / f"{input_name}.parquet", input_name, self.rows[input_name]
            )
        return data_dir


def core_database() -> DatabaseBuilder:
    """Return a builder with catalog entries for the four raw tables and their keys, but no data rows."""
    db = DatabaseBuilder()
    primary_keys = {
        "Users": "UserId",
        "Jobs": "Id",
        "JobApplications": "JobId UserId",
        "ApplicationEventFact": "Id",
    }
    for name, primary_key in primary_keys.items():
        fields = StructType.fromDDL(
            DECLARED_SCHEMAS[f"raw_{to_upper_snake_case(name).lower()}"]
        ).fields[:-1]
        columns = (
            f"{field.name.title().replace('_', '')}:{to_logical_type(field.dataType).name}"
            for field in fields
        )
        db.table(f"dbo.{name}", " ".join(columns), primary_key)
    db.table(
        "dbo.ContactChannelFact", "ContactChannelBw Label:TEXT", "ContactChannelBw"
    )
    db.link("dbo.Users", "FK_Channel", "ContactChannelBw", "dbo.PK_ContactChannelFact")
    db.link("dbo.Users", "FK_Inviter", "CreatedUserId", "dbo.PK_Users")
    db.link("dbo.Jobs", "FK_Recruiter", "EcruiterUserId", "dbo.PK_Users")
    db.link("dbo.JobApplications", "FK_Advert", "JobId", "dbo.PK_Jobs")
    db.link("dbo.JobApplications", "FK_Applicant", "UserId", "dbo.PK_Users")
    db.link("dbo.ApplicationEventFact", "FK_Actor", "CreatedUserId", "dbo.PK_Users")
    db.link(
        "dbo.ApplicationEventFact",
        "FK_Application",
        "JobId UserId",
        "dbo.PK_JobApplications",
    )
    return db


def write_empty_dataset(data_dir: Path) -> Path:
    return DatabaseBuilder().write(data_dir)


def write_edge_case_dataset(data_dir: Path) -> Path:
    db = core_database()
    _add_edge_case_catalog(db)
    _add_edge_case_rows(db)
    return db.write(data_dir)


def write_random_dataset(data_dir: Path, seed: int) -> Path:
    db, rng = core_database(), random.Random(seed)
    _add_random_catalog(db, rng)
    _add_random_rows(db, rng)
    for input_name, rows in db.rows.items():
        if not input_name.startswith("wh_") and input_name != "src_index_lines":
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return db.write(data_dir)


def _add_edge_case_catalog(db: DatabaseBuilder) -> None:
    db.table(
        "shop.Orders",
        "Id OwnerId CreatedUserId Paid:BOOLEAN CreatedOn:TIMESTAMP_TZ CreatedDate:DATE",
        "Id",
    )
    db.link("shop.Orders", "FK_Owner", "OwnerId", "dbo.PK_Users")
    db.link("shop.Orders", "FK_OwnerAgain", "OwnerId", "dbo.PK_Users")
    db.link("shop.Orders", "FK_Creator", "CreatedUserId", "dbo.PK_Users")
    db.table("shop.Order", "Id Code:TEXT", "Id")
    db.index("shop.Order", "UQ_Code", "true", "FALSE", "PK_Stale")
    db.table(
        "shop.Parcel",
        "OrderCode:TEXT HiddenId Date:DATE ValidTo:TIMESTAMP_TZ",
        unreplicated="Weight",
    )
    db.add(
        "wh_columns",
        **_parse_table_name("LIVEDB_SHOP.PARCEL"),
        column_name="WEIGHT_KG",
        data_type="FLOAT",
        ordinal_position=9,
    )
    db.link("shop.Parcel", "FK_Code", "OrderCode", "shop.UQ_Code")
    db.link("shop.Parcel", "FK_Hidden", "HiddenId", None)
    db.table("shop.Invoice", "OrderId", "OrderId")
    db.link("shop.Invoice", "FK_Invoiced", "OrderId", "shop.PK_Orders")
    db.table("shop.Refund", "Id OrderId", "Id")
    db.link("shop.Refund", "FK_Refunded", "OrderId", "shop.PK_Invoice")
    db.table("shop.Tariff", "A B C D E", "A B C D E")
    db.table("shop.Wording", "TextId Language:TEXT FlagsBw", "TextId Language")
    db.table("shop.Shelf", "Slot", "Aisle Slot", unreplicated="Aisle")
    db.table("shop.Note", "Id UserId JobId", "Id")
    db.link("shop.Note", "FK_Swapped", "UserId JobId", "dbo.PK_JobApplications")
    db.table('shop.Résumé,"v2"', "Id Straße:TEXT", "Id")
    db.table("shop.Hen", "Id EggId", "Id")
    db.table("shop.Egg", "Id HenId", "Id")
    db.table("shop.Omelette", "Id EggId", "Id")
    db.link("shop.Hen", "FK_Hatched", "EggId", "shop.PK_Egg")
    db.link("shop.Egg", "FK_Laid", "HenId", "shop.PK_Hen")
    db.link("shop.Omelette", "FK_Made", "EggId", "shop.PK_Egg")
    db.table("shop.Xdlt_A", "Id")
    db.table("shop.Report", "Id", table_type="VIEW")
    db.table("shop.PriceList", "Id Amount")
    db.warehouse_table(
        "LIVEDB_SHOP.PRICELIST",
        {"ID": "NUMBER"},
        created=datetime(2025, 4, 1, tzinfo=UTC),
    )
    db.source_table("shop.NeverCopied", ["Id"])
    db.rows["src_key_columns"] *= 2
    db.rows["src_constraints"] *= 2
    db.line("(21 rows affected)")


def _add_edge_case_rows(db: DatabaseBuilder) -> None:
    user = {
        "created_on": DST_GAP_TIMESTAMP,
        "terms_date": MIDNIGHT,
        "date_of_birth": datetime(1899, 12, 31, 23, tzinfo=UTC),
    }
    db.add(
        "raw_users",
        user_id=1,
        email="old",
        row_iteration=version(2**63 - 1),
        _dlt_load_id=MAY_LOAD,
        **user,
    )
    db.add("raw_users", user_id=1, email=None, row_iteration=version(2**63), **user)
    db.add(
        "raw_users",
        user_id=2,
        email="a",
        created_user_id=404,
        row_iteration=version(5),
        _dlt_load_id="manual",
    )
    db.add(
        "raw_users",
        user_id=2,
        email="é",
        created_user_id=1,
        row_iteration=version(5),
        _dlt_load_id="",
    )
    db.add("raw_users", user_id=3, created_user_id=2)
    db.add("raw_users", user_id=4, created_user_id=5)
    db.add("raw_users", user_id=5, created_user_id=4)

    job = {
        "date_posted": DST_GAP_TIMESTAMP,
        "live_until": DST_GAP_TIMESTAMP,
        "expires_on": MIDNIGHT,
        "ecruiter_user_id": 1,
    }
    db.add("raw_jobs", id=1, title="third", time_stamp=version(2**64 - 1), **job)
    db.add(
        "raw_jobs",
        id=1,
        title="first",
        time_stamp=version(1),
        _dlt_load_id=FEBRUARY_LOAD,
        **job,
    )
    db.add(
        "raw_jobs",
        id=1,
        title="edited",
        time_stamp=version(1),
        _dlt_load_id=MAY_LOAD,
        **job,
    )
    db.add(
        "raw_jobs",
        id=1,
        title="second",
        time_stamp=version(2),
        _dlt_load_id="1e9",
        **job,
    )
    db.add("raw_jobs", id=2, title="unversioned", ecruiter_user_id=3)

    application = {"applied_on": DST_GAP_TIMESTAMP, "interview_date": MIDNIGHT}
    deliveries = (
        (JANUARY_LOAD, 2, MIDNIGHT),
        (FEBRUARY_LOAD, 1, MIDNIGHT),
        (MAY_LOAD, 2, DST_GAP_TIMESTAMP),
    )
    for load_id, row_version, available_from in deliveries:
        delivery = {
            "_dlt_load_id": load_id,
            "app_row_iteration": version(row_version),
            "available_from": available_from,
        }
        db.add("raw_job_applications", job_id=1, user_id=1, **delivery, **application)
    for job_id, user_id in (
        (2, 1),
        (10**12 + 1, 0),
        (-1, -(2**63)),
        (MAX_KEY_PART, MAX_KEY_PART),
    ):
        db.add(
            "raw_job_applications",
            job_id=job_id,
            user_id=user_id,
            app_row_iteration=version(1),
        )

    event = {
        "occurred_at": DST_GAP_TIMESTAMP,
        "row_iteration": version(1),
        "created_user_id": 1,
    }
    application_keys = (
        (1, 1),
        (None, None),
        (1, None),
        (10**12 + 1, 0),
        (1, 4),
        (2, 1),
    )
    for event_id, (job_id, user_id) in enumerate(application_keys, start=1):
        db.add(
            "raw_application_event_fact",
            id=event_id,
            job_id=job_id,
            user_id=user_id,
            **event,
        )
    db.add(
        "raw_application_event_fact",
        id=5,
        job_id=1,
        user_id=4,
        _dlt_load_id=MAY_LOAD,
        **event,
    )
    db.add("raw_application_event_fact", id=7, _dlt_load_id=f" {MAY_LOAD}", **event)
    db.add("raw_application_event_fact", id=8, row_iteration=b"")


def _add_random_catalog(db: DatabaseBuilder, rng: random.Random) -> None:
    stems = (
        "Pot",
        "Pots",
        "Orders",
        "Order",
        "Ecruiter",
        "Recruiter",
        "PotTypes",
        "sysPot",
        "Écu$",
        "Users",
    )
    templates = ("{}", "{}Fact", "Lookup{}", "{}Lookup", "{}FactFk")
    candidate_columns = """Id PotId OrderId PotBw PotBwBw PotIdBw OrderBw UserId Paid Date DateDate DateOfBirth BirthDate
        PlaceOfBirth MadeOn MadeAt MadeDate DateRange ValidTo TimeStamp RowIteration BirthRowIteration EcruiterId
        RecruiterId CreatedUserId CreatedByUserId Cost$ Cost _dlt_load_id _dlt_load_id_at""".split()
    data_types = (
        "NUMBER",
        "NUMBER",
        "NUMBER",
        "TEXT",
        "DATE",
        "TIMESTAMP_TZ",
        "TIMESTAMP_NTZ",
        "BINARY",
        "BOOLEAN",
    )
    tables = [
        f"{schema}.{template.format(stem)}"
        for schema in ("a", "b_c")
        for stem in stems
        for template in templates
    ]
    for table in tables:
        schema, name = table.split(".")
        columns = rng.sample(candidate_columns[:7], 3) + rng.sample(
            candidate_columns[7:], 7
        )
        replicated_columns = " ".join(
            f"{column}:{rng.choice(data_types)}" for column in columns[1:]
        )
        primary_key = " ".join(
            rng.sample(columns[:5], rng.choice((0, 1, 1, 1, 1, 2, 2, 3)))
        )
        created = MIDNIGHT + timedelta(days=rng.randrange(180))
        db.table(
            table,
            replicated_columns,
            primary_key,
            f"{columns[0]} {columns[1].lower()} Ex_{columns[4]}",
            created=created,
        )
        warehouse_table = _parse_table_name(
            f"LIVEDB_{schema.upper()}.{to_upper_snake_case(name)}"
        )
        db.add(
            "wh_columns",
            **warehouse_table,
            column_name=f"{columns[5].upper()}_2",
            data_type="VARIANT",
            ordinal_position=20,
        )
        if rng.random() < 0.1 and to_upper_snake_case(name) != name.upper():
            db.warehouse_table(
                f"LIVEDB_{schema.upper()}.{name.upper()}",
                {"I_D": "TEXT", "POT_ID": "NUMBER"},
            )
        if rng.random() < 0.1:
            db.constraint(
                table, f"{rng.choice('AZ')}_{name}", "PRIMARY KEY", columns[2:4]
            )
        db.constraint(table, f"UQ_{name}", "UNIQUE", columns[1:3])
        for _ in range(2):
            flags = rng.choices(("1", "0", "True", "", "maybe"), k=2)
            db.index(
                table,
                rng.choice((f"UQ_{name}", "IX_Shared")),
                *flags,
                rng.choice(("", f"UQ_{name}")),
            )
        for i in range(rng.randrange(4)):
            parent_key = rng.choice(tables).replace(
                ".", rng.choice((".PK_", ".PK_", ".PK_", ".UQ_"))
            )
            referenced_constraint = rng.choice(
                (parent_key,) * 8
                + ("a.IX_Shared", "dbo.PK_Users", "dbo.PK_JobApplications", None)
            )
            fk_columns = " ".join(rng.sample(columns[:5], rng.choice((1, 1, 2, 3))))
            db.link(
                table,
                f"FK_{name}_{i}",
                rng.choice((primary_key or fk_columns, fk_columns)),
                referenced_constraint,
            )


def _add_random_rows(db: DatabaseBuilder, rng: random.Random) -> None:
    long_text = "ß" * 70
    values_by_type = {
        "bigint": [*range(1, 40), 1, 1, 1, 1, 1, 1],
        "string": [
            "",
            "a",
            "A",
            "a ",
            "\U0001f600",
            "\uffff",
            long_text,
            long_text + "!",
        ],
        "binary": [
            b"",
            b"\x01",
            version(1),
            version(2),
            version(2_000_001),
            version(2**63),
            b"\x00" * 9,
        ],
        "timestamp": [
            MIDNIGHT,
            MIDNIGHT,
            DST_GAP_TIMESTAMP,
            datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        ],
        "boolean": [True, False],
        "double": [0.0, 0.5, float("nan"), float("-inf")],
        "decimal(12,2)": [Decimal("0.10"), Decimal("-7")],
        "date": [date(1900, 1, 1), date(2099, 12, 31)],
    }
    load_ids = (
        JANUARY_LOAD,
        JANUARY_LOAD + "0",
        FEBRUARY_LOAD,
        MAY_LOAD,
        "99999999999.9999999",
        "",
        "1e9",
        "17\n",
    )
    primary_keys = {
        "raw_users": ["user_id"],
        "raw_jobs": ["id"],
        "raw_job_applications": ["job_id", "user_id"],
        "raw_application_event_fact": ["id"],
    }
    for (input_name, primary_key), row_count in zip(
        primary_keys.items(), (80, 80, 500, 500), strict=True
    ):
        fields = StructType.fromDDL(DECLARED_SCHEMAS[input_name]).fields
        for _ in range(row_count):
            row = {
                field.name: rng.choice(values_by_type[field.dataType.simpleString()])
                for field in fields
            }
            if "job_id" in row:
                row["job_id"] = rng.choice(
                    (1, 1, 1, 2, 3, 77, -1, MAX_KEY_PART, 10**12 + 1)
                )
            sparse_row = {
                column: value
                for column, value in row.items()
                if column in primary_key or rng.random() < 0.6
            }
            db.add(input_name, **{**sparse_row, "_dlt_load_id": rng.choice(load_ids)})


def _parse_table_name(table: str) -> dict[str, str]:
    return dict(zip(("table_schema", "table_name"), table.split("."), strict=True))


def _constraint_fields(table: str, name: str) -> dict[str, str]:
    return {
        "constraint_catalog": "Live",
        "constraint_schema": table.split(".")[0],
        "constraint_name": name,
    }
