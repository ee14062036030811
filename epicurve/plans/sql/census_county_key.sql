-- Join key of each census area.
SELECT stname, ctyname,
       lower(CASE WHEN stname = 'New York' AND regexp_matches(ctyname, 'New York|Kings|Queens|Bronx|Richmond') THEN 'New York City'
                 WHEN ctyname = 'District of Columbia' THEN 'District of Columbia'
                 WHEN regexp_matches(ctyname, '([A-Za-z\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}.''-]*)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}](?:County|Parish)') THEN regexp_extract(ctyname, '([A-Za-z\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}.''-]*)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}](?:County|Parish)', 1) END) AS county_key
FROM (SELECT DISTINCT stname, ctyname FROM census_estimates)
