-- Deaths (decimal text) over cases, as a percentage, for matching countries.
WITH r AS (
  SELECT location, date, total_deaths, total_cases,
         CASE WHEN regexp_full_match(total_deaths, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
              THEN TRY_CAST(trim(total_deaths) AS DOUBLE) END AS deaths_num
  FROM deaths
  WHERE continent IS NOT NULL AND location ILIKE '%islands%'
)
SELECT location, date, total_deaths, total_cases,
       CASE WHEN total_cases <> 0 AND NOT isnan(total_cases) AND NOT isnan(deaths_num)
            THEN deaths_num / total_cases * 100 END AS DeathPercentage
FROM r
ORDER BY location, date
