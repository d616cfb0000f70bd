"""Declared schemas of the input tables."""

_LOAD_ID_DDL = "_dlt_load_id string"
_TABLE_DDL = "table_schema string, table_name string"
_CONSTRAINT_DDL = (
    "constraint_catalog string, constraint_schema string, constraint_name string"
)

DECLARED_SCHEMAS = {
    "wh_tables": f"{_TABLE_DDL}, table_type string, created timestamp",
    "wh_columns": f"""{_TABLE_DDL}, column_name string, data_type string, character_maximum_length bigint,
        numeric_precision int, numeric_scale int, datetime_precision int, ordinal_position int""",
    "src_tables": f"{_TABLE_DDL}, {_LOAD_ID_DDL}",
    "src_columns": f"{_TABLE_DDL}, column_name string, {_LOAD_ID_DDL}",
    "src_constraints": f"""{_CONSTRAINT_DDL}, table_catalog string, {_TABLE_DDL}, constraint_type string,
        is_deferrable string, initially_deferred string, {_LOAD_ID_DDL}""",
    "src_key_columns": f"""{_CONSTRAINT_DDL}, table_catalog string, {_TABLE_DDL}, column_name string,
        ordinal_position int, {_LOAD_ID_DDL}""",
    "src_references": f"""{_CONSTRAINT_DDL}, unique_constraint_catalog string, unique_constraint_schema string,
        unique_constraint_name string, match_option string, update_rule string, delete_rule string, {_LOAD_ID_DDL}""",
    "src_index_lines": "line_id bigint, file_name string, line string",
    "raw_users": f"""user_id bigint, created_user_id bigint, ecruiter_team_id bigint, contact_channel_bw bigint,
        email string, display_name string, place_of_birth string, date_of_birth timestamp, created_on timestamp,
        terms_date timestamp, deleted_on timestamp, is_active boolean, row_iteration binary, {_LOAD_ID_DDL}""",
    "raw_jobs": f"""id bigint, ecruiter_user_id bigint, updated_user_id bigint, sector_id bigint,
        external_id string, title string, description string, salary_from decimal(12,2),
        salary_to decimal(12,2), paid boolean, date_posted timestamp, live_until timestamp,
        expires_on timestamp, starts_on date, logo_hash binary, time_stamp binary, {_LOAD_ID_DDL}""",
    "raw_job_applications": f"""job_id bigint, user_id bigint, status string, applied_on timestamp,
        available_from timestamp, interview_date timestamp, is_withdrawn boolean, cover_note string,
        match_score double, app_row_iteration binary, {_LOAD_ID_DDL}""",
    "raw_application_event_fact": f"""id bigint, job_id bigint, user_id bigint, created_user_id bigint,
        event_type string, detail string, occurred_at timestamp, duration_ms bigint, row_iteration binary,
        {_LOAD_ID_DDL}""",
}
