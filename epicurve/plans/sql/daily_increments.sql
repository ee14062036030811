-- Cumulative counts to daily new cases and deaths per (county, state).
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
),
inc AS (
    SELECT county, state, date, cases, deaths,
           cases - coalesce(lag(cases) OVER w, 0) AS cases_new,
           deaths - coalesce(lag(deaths) OVER w, 0) AS deaths_new
    FROM clean
    WINDOW w AS (PARTITION BY county, state ORDER BY date)
)
SELECT county, state, date, cases, deaths, cases_new, deaths_new FROM inc
