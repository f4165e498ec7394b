-- Cumulative cases over population, as a percentage, for matching countries.
SELECT location, date, total_cases, population,
       CASE WHEN population <> 0 AND NOT isnan(population) AND NOT isnan(total_cases)
            THEN total_cases / population * 100 END AS ContractionPercentage
FROM deaths
WHERE continent IS NOT NULL AND location ILIKE '%islands%'
ORDER BY location, date
