-- Typed rows of the newest workbook's two sheets.
WITH newest AS (SELECT * FROM workbook_rows WHERE workbook = (SELECT max(workbook) FROM workbook_rows)),
sheets AS (
    SELECT row_id, sheet, county, day,
           CASE sheet WHEN 'Cases' THEN 'cases' WHEN 'Deaths' THEN 'deaths' END AS series,
           CASE sheet WHEN 'Cases' THEN new_pos_all WHEN 'Deaths' THEN deaths END AS value
    FROM newest WHERE sheet IN ('Cases', 'Deaths')
)
SELECT row_id, sheet, county, day, value FROM sheets
