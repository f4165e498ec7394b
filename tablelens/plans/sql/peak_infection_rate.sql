-- Highest case count and highest infected share per (location, population).
SELECT location, population,
       MAX(total_cases) AS HighestInfectionCount,
       MAX(CASE WHEN population <> 0 AND NOT isnan(population) AND NOT isnan(total_cases)
                THEN total_cases / population END) * 100 AS InfectionPercentage
FROM deaths
WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY InfectionPercentage DESC NULLS LAST
