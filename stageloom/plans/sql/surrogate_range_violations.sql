-- Application keys with a part out of range, and their collisions.
WITH pairs AS (
    SELECT job_id, user_id, count(*) AS row_count, user_id::HUGEINT * 1000000000000 + job_id AS unchecked,
           job_id NOT BETWEEN 0 AND 999999999999 AS bad_job, user_id NOT BETWEEN 0 AND 999999999999 AS bad_user
    FROM raw_job_applications GROUP BY job_id, user_id
)
SELECT job_id, user_id, if(bad_job, if(bad_user, 'both', 'job_id'), 'user_id') AS bad_part,
       unchecked::DECIMAL(38,0) AS unchecked_key, count(*) OVER (PARTITION BY unchecked) - 1 AS colliding_pairs,
       row_count
FROM pairs
QUALIFY bad_job OR bad_user
