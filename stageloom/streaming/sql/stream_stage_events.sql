-- A stream stages the events as a batch does.
-- uses: stage_application_events
FROM stage_application_events
