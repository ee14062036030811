-- Statewide total per series and day of the newest workbook.
WITH newest AS (SELECT * FROM workbook_rows WHERE workbook = (SELECT max(workbook) FROM workbook_rows)),
sheets AS (
    SELECT row_id, sheet, county, day,
           CASE sheet WHEN 'Cases' THEN 'cases' WHEN 'Deaths' THEN 'deaths' END AS series,
           CASE sheet WHEN 'Cases' THEN new_pos_all WHEN 'Deaths' THEN deaths END AS value
    FROM newest WHERE sheet IN ('Cases', 'Deaths')
),
totals AS (
    SELECT series, day, CAST(sum(coalesce(value, 0)) AS BIGINT) AS total
    FROM sheets WHERE day IS NOT NULL GROUP BY series, day
)
SELECT series, day, total FROM totals
