-- Feed counties with no census population.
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
pop AS (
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
SELECT county, state, county_key, count(*) AS rows, arg_max_null(cases, date) AS last_cases
FROM (SELECT county, state, date, cases,
             CASE WHEN regexp_matches(regexp_replace(lower(county), 'new york([\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}])city', 'new york\1#', 'g'), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]city')
                THEN regexp_replace(lower(county), '([A-Za-z\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}.''-]*)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]city', '\1', 'g')
                ELSE lower(county) END AS county_key
      FROM clean) c
WHERE NOT EXISTS (SELECT 1 FROM pop p WHERE p.county_key = c.county_key AND p.state = c.state)
GROUP BY county, state, county_key
