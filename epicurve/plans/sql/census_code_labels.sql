-- Labels and row counts of the census year and age codes.
SELECT year, agegrp,
       CASE year WHEN 1 THEN '4/1/2010 census' WHEN 2 THEN '4/1/2010 est. base' WHEN 3 THEN '7/1/2010 est.' WHEN 4 THEN '7/1/2011 est.' WHEN 5 THEN '7/1/2012 est.' WHEN 6 THEN '7/1/2013 est.' WHEN 7 THEN '7/1/2014 est.' WHEN 8 THEN '7/1/2015 est.' WHEN 9 THEN '7/1/2016 est.' WHEN 10 THEN '7/1/17 est.' END AS year_descr,
       CASE agegrp WHEN 0 THEN 'Total' WHEN 1 THEN '0-4' WHEN 2 THEN '5-9' WHEN 3 THEN '10-14' WHEN 4 THEN '15-19' WHEN 5 THEN '20-24' WHEN 6 THEN '25-29' WHEN 7 THEN '30-34' WHEN 8 THEN '35-38' WHEN 9 THEN '40-44' WHEN 10 THEN '45-49' WHEN 11 THEN '50-54' WHEN 12 THEN '55-59' WHEN 13 THEN '60-64' WHEN 14 THEN '65-69' WHEN 15 THEN '70-74' WHEN 16 THEN '75-79' WHEN 17 THEN '80-84' WHEN 18 THEN '85+' END AS agegrp_descr,
       count(*) AS rows
FROM census_estimates GROUP BY year, agegrp
