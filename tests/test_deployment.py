"""Tests for deployment script generation and file export."""

import pytest

from stageloom.errors import MissingInputError
from stageloom.plans.deployment import (
    FILES_PER_SCHEMA,
    MASTER_SCRIPT,
    SCRIPTS_FOLDER,
    export_view_files,
)
from stageloom.sources.text_files import write_named_files
from tests.support import collect_dict

HEN_SCRIPT = """\
-- ================================================================
-- View: LIVEDB_SHOP.STG_HEN
-- Source: LIVEDB_SHOP.HEN
-- ================================================================

CREATE OR REPLACE VIEW LIVEDB_SHOP.STG_HEN AS
SELECT
    -- Category: 1_PRIMARY_KEY
    ID AS HEN_ID,
    -- Category: 2_FOREIGN_KEY
    EGG_ID,
    -- Category: 8_ROW_ITERATION_DLT
    _DLT_LOAD_ID::TEXT AS _DLT_LOAD_ID,
    _DLT_LOAD_ID::NUMBER(18,7)::TIMESTAMP_NTZ(9) AS _DLT_LOAD_ID_AT,
    _DLT_LOAD_ID::NUMBER(18,7) AS _DLT_LOAD_ID_NUM
FROM LIVEDB_SHOP.HEN
;
"""


def test_view_files_overwrite_existing_files_and_match_manifest(awkward):
    scripts_dir = awkward.out_dir / SCRIPTS_FOLDER
    (scripts_dir / "LIVEDB_SHOP").mkdir(parents=True, exist_ok=True)
    (scripts_dir / "LIVEDB_SHOP/STG_HEN.sql").write_text("outdated\n" * 1000)

    manifest = {
        row.file_path: row for row in awkward.run("export_view_files").collect()
    }
    files = {
        str(path.relative_to(scripts_dir)): path.read_bytes()
        for path in scripts_dir.glob("*/[!_]*")
    }
    assert {
        path: (row.byte_count, row.line_count) for path, row in manifest.items()
    } == {path: (len(content), content.count(b"\n")) for path, content in files.items()}
    assert files["LIVEDB_SHOP/STG_HEN.sql"].decode() == HEN_SCRIPT
    assert 'LIVEDB_SHOP/STG_RÉSUMÉ,"V2".sql' in files
    collision_entry = manifest["LIVEDB_SHOP/STG_ORDER.sql"]
    assert (collision_entry.table_name, collision_entry.shadowed_tables) == ("ORDER", 1)
    file_counts = collect_dict(
        awkward.store.read(FILES_PER_SCHEMA), "table_schema", "file_count"
    )
    assert file_counts == {"LIVEDB_DBO": 5, "LIVEDB_SHOP": 13}


def test_bundle_files_match_returned_scripts(awkward):
    awkward.run("schema_deploy_bundles")
    bundles = collect_dict(
        awkward.run("schema_deploy_bundles"), "table_schema", "combined_script"
    )
    files = (awkward.out_dir / SCRIPTS_FOLDER).glob("*/_DEPLOY_ALL.sql")
    assert {
        path.parent.name: path.read_text(encoding="utf-8") for path in files
    } == bundles
    assert f";\n\n{HEN_SCRIPT}\n-- =" in bundles["LIVEDB_SHOP"]


@pytest.mark.usefixtures("many_partitions")
def test_master_script_part_files_match_returned_fragments(tangled):
    fragments = sorted(tangled.run("master_deploy_script").collect())
    part_files = sorted(max((tangled.out_dir / MASTER_SCRIPT).iterdir()).glob("part-*"))
    script = b"".join(path.read_bytes() for path in part_files)
    assert len(part_files) > 1
    assert [fragment.piece_number for fragment in fragments] == list(
        range(len(fragments))
    )
    assert script == "".join(fragment.piece_text for fragment in fragments).encode()
    assert all(
        script.startswith(fragment.piece_text.encode(), fragment.start_byte)
        for fragment in fragments
    )


def test_export_error_identifies_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="wh_tables is missing"):
        export_view_files(spark, str(tmp_path))


def test_write_named_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.sql("SELECT 'a/../../escaped.sql' AS file_path, 'text' AS text")
    with pytest.raises(Exception, match="outside the output folder"):
        write_named_files(files_df, f"file:{tmp_path}/out").collect()
    assert not list(tmp_path.iterdir())
