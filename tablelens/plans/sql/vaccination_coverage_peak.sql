-- Highest coverage per country and the earliest date it was reached.
WITH p AS (
  SELECT d.location, d.date, d.population,
         SUM(CASE WHEN regexp_full_match(v.new_vaccinations, ' *[+-]?[0-9]+ *')
                  THEN TRY_CAST(trim(v.new_vaccinations) AS BIGINT) END)
           OVER (PARTITION BY d.location ORDER BY d.date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling
  FROM deaths d
  JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), c AS (
  SELECT location, date,
         CASE WHEN population <> 0 AND NOT isnan(population) THEN rolling / population * 100 END AS cov
  FROM p
), r AS (
  SELECT location, cov, date,
         row_number() OVER (PARTITION BY location ORDER BY cov DESC NULLS LAST, date) AS rn
  FROM c
)
SELECT location, cov AS peak_coverage_pct, CASE WHEN cov IS NOT NULL THEN date END AS peak_date
FROM r WHERE rn = 1
ORDER BY peak_coverage_pct DESC NULLS LAST
