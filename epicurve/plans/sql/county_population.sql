-- Mid-2017 population per state and county key, boroughs added up.
WITH pop AS (
    -- Mid-2017 population (year code 10, all ages) per state and county key.
    SELECT state, county_key, CAST(coalesce(sum(tot_pop), 0) AS BIGINT) AS tot_pop
    FROM (SELECT stname AS state, tot_pop,
                 lower(CASE WHEN stname = 'New York' AND regexp_matches(ctyname, 'New York|Kings|Queens|Bronx|Richmond') THEN 'New York City'
                 WHEN ctyname = 'District of Columbia' THEN 'District of Columbia'
                 WHEN regexp_matches(ctyname, '([A-Za-z\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}.''-]*)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}](?:County|Parish)') THEN regexp_extract(ctyname, '([A-Za-z\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}.''-]*)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}](?:County|Parish)', 1) END) AS county_key
          FROM census_estimates WHERE year = 10 AND agegrp = 0)
    WHERE county_key IS NOT NULL
    GROUP BY state, county_key
)
SELECT state, county_key, tot_pop FROM pop
