-- Each distinct delivery of an event.
-- uses: stage_application_events
SELECT DISTINCT application_event_id, _row_iteration_num, created_by_user_id, job_id, user_id, occurred_at, detail,
       event_type, duration_ms
FROM stage_application_events
