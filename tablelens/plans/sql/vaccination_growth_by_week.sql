-- New doses per country and week, each day with its largest report.
WITH days AS (
  SELECT d.location, d.date, max(d.population) AS people,
         max(CASE WHEN regexp_full_match(v.new_vaccinations, ' *[+-]?[0-9]+ *')
                  THEN TRY_CAST(trim(v.new_vaccinations) AS BIGINT) END) AS doses
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
  GROUP BY ALL
), weeks AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(sum(doses) AS BIGINT) AS new_doses, max(people) AS people
  FROM days GROUP BY ALL HAVING count(doses) > 0
)
SELECT location, week_start, new_doses,
       CAST(sum(new_doses) OVER (PARTITION BY location ORDER BY week_start) AS BIGINT) AS total_doses,
       CASE WHEN people <> 0 THEN new_doses / people * 100 END AS doses_per_100
FROM weeks
