-- County-days sent as several distinct lines: first versus final version.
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
SELECT county, state, date, versions, first_cases, final_cases,
       final_cases - first_cases AS cases_change, final_deaths - first_deaths AS deaths_change,
       CAST(floor(epoch(final_at - first_at) / 86400) AS INTEGER) AS lag_days
FROM (
    SELECT county, state, date,
           count(DISTINCT report_id) AS versions,
           arg_min_null(cases, (received_at, report_id)) AS first_cases,
           arg_max_null(cases, (received_at, report_id)) AS final_cases,
           arg_min_null(deaths, (received_at, report_id)) AS first_deaths,
           arg_max_null(deaths, (received_at, report_id)) AS final_deaths,
           min(received_at) AS first_at, max(received_at) AS final_at
    FROM valid GROUP BY county, state, date
)
WHERE versions >= 2
