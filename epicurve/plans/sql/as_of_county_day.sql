-- Clean reports built only from lines received by 2020-12-01 00:00:00.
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
    FROM (SELECT * FROM case_reports WHERE received_at <= TIMESTAMP '2020-12-01 00:00:00')
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(date AS DATE) IS NOT NULL
),
clean AS (
    -- One current line per (county, state, date): greatest (received_at, report_id).
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY county, state, date
                               ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT report_id, date, county, state, fips, cases, deaths, received_at FROM clean
