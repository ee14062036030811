-- Feed lines whose date is not a real day written YYYY-MM-DD, one row per report_id.
SELECT report_id, any_value(date) AS raw_date, any_value(county) AS county, any_value(state) AS state,
       any_value(received_at) AS received_at, 'bad_date' AS reason
FROM case_reports
WHERE date IS NULL
   OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR TRY_CAST(date AS DATE) IS NULL
GROUP BY report_id
