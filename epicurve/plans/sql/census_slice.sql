-- The mid-2017 estimate (year code 10) for all ages (age code 0).
SELECT census_id, stname, ctyname, tot_pop FROM census_estimates WHERE year = 10 AND agegrp = 0
