-- Highest whole-number death count per country.
SELECT location,
       MAX(CASE WHEN regexp_full_match(total_deaths, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(total_deaths) AS BIGINT) END) AS TotalDeathCount
FROM deaths
WHERE continent IS NOT NULL
GROUP BY location
ORDER BY TotalDeathCount DESC NULLS LAST
