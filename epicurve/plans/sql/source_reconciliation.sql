-- Weekly cases and deaths per county of one state: its own workbook against the feed.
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
),
feed AS (
    SELECT county, CAST(date_trunc('week', date) AS DATE) AS week,
           CAST(sum(coalesce(cases_new, 0)) AS BIGINT) AS feed_cases,
           CAST(sum(coalesce(deaths_new, 0)) AS BIGINT) AS feed_deaths
    FROM inc WHERE state = 'Washington' GROUP BY ALL
),
workbook AS (
    SELECT county, CAST(date_trunc('week', day) AS DATE) AS week,
           CAST(sum(coalesce(new_pos_all, 0)) FILTER (sheet = 'Cases') AS BIGINT) AS workbook_cases,
           CAST(sum(coalesce(deaths, 0)) FILTER (sheet = 'Deaths') AS BIGINT) AS workbook_deaths
    FROM workbook_rows
    WHERE workbook = (SELECT max(workbook) FROM workbook_rows)
      AND sheet IN ('Cases', 'Deaths') AND day IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(f.county, w.county) AS county, coalesce(f.week, w.week) AS week,
       feed_cases, workbook_cases, workbook_cases - feed_cases AS cases_diff,
       feed_deaths, workbook_deaths, workbook_deaths - feed_deaths AS deaths_diff
FROM feed f FULL JOIN workbook w ON f.county = w.county AND f.week = w.week
