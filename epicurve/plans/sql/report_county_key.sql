-- Join key of each (county, state) of the clean feed.
WITH valid AS (
    -- Lines whose date is a real day written exactly YYYY-MM-DD.
    SELECT report_id,
           CAST(date AS DATE) AS date,
           county,
           state,
           CASE WHEN trim(fips) <> ''
                THEN TRY_CAST(trunc(TRY_CAST(trim(fips) AS DOUBLE)) AS INTEGER) END AS fips,
           cases,
           deaths,
           received_at
    FROM case_reports
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(date AS DATE) IS NOT NULL
)
SELECT county, state,
       CASE WHEN regexp_matches(regexp_replace(lower(county), 'new york([\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}])city', 'new york\1#', 'g'), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]city')
                THEN regexp_replace(lower(county), '([A-Za-z\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}.''-]*)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]city', '\1', 'g')
                ELSE lower(county) END AS county_key
FROM (SELECT DISTINCT county, state FROM valid)
