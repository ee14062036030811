-- Areas and years whose all-ages row disagrees with the sum of the age rows.
SELECT stname, ctyname, year, total, age_sum, missing_ages FROM (
    SELECT stname, ctyname, year,
           max(tot_pop) FILTER (WHERE agegrp = 0) AS total,
           CAST(sum(tot_pop) FILTER (WHERE agegrp BETWEEN 1 AND 18) AS BIGINT) AS age_sum,
           18 - count(DISTINCT agegrp) FILTER (WHERE agegrp BETWEEN 1 AND 18)
              + count(*) FILTER (WHERE agegrp BETWEEN 1 AND 18 AND tot_pop IS NULL) AS missing_ages
    FROM census_estimates GROUP BY stname, ctyname, year
)
WHERE total IS NULL OR total IS DISTINCT FROM age_sum OR missing_ages > 0
