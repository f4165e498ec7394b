-- Worldwide sums over country rows.
WITH s AS (
  SELECT SUM(new_cases) AS total_cases,
         CAST(SUM(CASE WHEN regexp_full_match(new_deaths, ' *[+-]?[0-9]+ *')
                       THEN TRY_CAST(trim(new_deaths) AS BIGINT) END) AS BIGINT) AS total_deaths
  FROM deaths
  WHERE continent IS NOT NULL
)
SELECT total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths / total_cases * 100 END AS DeathPercentage
FROM s
