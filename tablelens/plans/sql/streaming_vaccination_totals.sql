-- Once every row has arrived: whole-number doses, latest reported date and rows per location.
WITH v AS (
  SELECT location, date,
         CASE WHEN regexp_full_match(new_vaccinations, ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END AS dose
  FROM vaccinations
  WHERE continent IS NOT NULL
)
SELECT location, CAST(sum(dose) AS BIGINT) AS vaccinations,
       max(CASE WHEN dose IS NOT NULL THEN date END) AS last_report_date,
       count(*) AS n_rows
FROM v GROUP BY location
