-- Running vaccination rows as whole-number decimals, coverage from the stored values.
WITH p AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         SUM(CASE WHEN regexp_full_match(v.new_vaccinations, ' *[+-]?[0-9]+ *')
                  THEN TRY_CAST(trim(v.new_vaccinations) AS BIGINT) END)
           OVER (PARTITION BY d.location ORDER BY d.date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling
  FROM deaths d
  JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), s AS (
  SELECT continent, location, date,
         TRY_CAST(round(population) AS DECIMAL(18,0)) AS population,
         TRY_CAST(round(CASE WHEN regexp_full_match(new_vaccinations, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                             THEN TRY_CAST(trim(new_vaccinations) AS DECIMAL(38,18)) END, 0) AS DECIMAL(18,0)) AS new_vaccinations,
         TRY_CAST(rolling AS DECIMAL(18,0)) AS RollingPeopleVaccinated
  FROM p
)
SELECT *, CASE WHEN population <> 0
               THEN CAST(RollingPeopleVaccinated AS DOUBLE) / CAST(population AS DOUBLE) * 100 END AS coverage_pct
FROM s
