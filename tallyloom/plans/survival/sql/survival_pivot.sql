SELECT pclass,
       count(survived) FILTER (sex = 'female') AS female_n,
       100 * avg(survived) FILTER (sex = 'female') AS female_pct,
       count(survived) FILTER (sex = 'male') AS male_n,
       100 * avg(survived) FILTER (sex = 'male') AS male_pct
FROM passengers WHERE pclass IS NOT NULL GROUP BY 1
