-- Merging batch by batch ends in each advert's current row.
-- uses: current_jobs
FROM current_jobs
