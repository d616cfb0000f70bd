-- The ledger after the backfill and one further run.
-- uses: stage_application_events
SELECT _dlt_load_id, _dlt_load_id_at::DATE AS load_date, if(_dlt_load_id_at < '2025-04-01', 1, 2) AS run_number,
       count(*) AS row_count, count(DISTINCT application_event_id) AS event_count,
       min(occurred_date) AS oldest_occurred_date
FROM stage_application_events
GROUP BY ALL
