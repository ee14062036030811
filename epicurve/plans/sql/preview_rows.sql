-- First five rows of the newest workbook's Cases sheet.
WITH newest AS (SELECT * FROM workbook_rows WHERE workbook = (SELECT max(workbook) FROM workbook_rows))
SELECT row_id, workbook, sheet, county, day, new_pos_all, deaths
FROM newest WHERE sheet = 'Cases'
ORDER BY day NULLS LAST, county, row_id
LIMIT 5
