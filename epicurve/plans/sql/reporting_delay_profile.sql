-- Share of each state's county-days that had arrived, and had settled, up to 30 days after their date.
WITH days AS (
    SELECT county, state, CAST(date AS DATE) AS date,
           CAST(min(received_at) AS DATE) AS first_day,
           CAST(max(received_at) AS DATE) AS final_day
    FROM case_reports
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(date AS DATE) IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT state, CAST(lag AS INTEGER) AS lag,
           count(*) AS keys,
           count(*) FILTER (first_day <= date + CAST(lag AS INTEGER)) AS arrived,
           count(*) FILTER (final_day <= date + CAST(lag AS INTEGER)) AS settled
    FROM days CROSS JOIN range(31) AS lags(lag)
    GROUP BY ALL
)
SELECT state, lag, keys, arrived, settled, arrived / keys AS arrived_share, settled / keys AS settled_share
FROM counts
