-- Every load id with its time and number, which are null if it is not plainly epoch seconds.
-- uses: raw_versions
SELECT _dlt_load_id, make_timestamp(floor(seconds::DECIMAL(38,7) * 1000000)::BIGINT) AS _dlt_load_id_at,
       seconds AS _dlt_load_id_num
FROM (
    SELECT DISTINCT _dlt_load_id,
           if(regexp_full_match(_dlt_load_id, '[0-9]{1,11}([.][0-9]{1,7})?'), _dlt_load_id, NULL)::DECIMAL(18,7)
               AS seconds
    FROM raw_versions
)
