-- Running vaccination totals over every (country row, vaccination row) pair.
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       CAST(SUM(CASE WHEN regexp_full_match(v.new_vaccinations, ' *[+-]?[0-9]+ *')
                     THEN TRY_CAST(trim(v.new_vaccinations) AS BIGINT) END)
            OVER (PARTITION BY d.location ORDER BY d.date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS RollingPeopleVaccinated
FROM deaths d
JOIN vaccinations v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL
