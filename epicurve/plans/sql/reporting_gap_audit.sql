-- Runs of missing days inside each county's series.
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
),
clean AS (
    -- One current line per (county, state, date): greatest (received_at, report_id).
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY county, state, date
                               ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT county, state, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS INTEGER) AS days
FROM (SELECT county, state, date, lag(date) OVER (PARTITION BY county, state ORDER BY date) AS prev FROM clean)
WHERE date - prev > 1
