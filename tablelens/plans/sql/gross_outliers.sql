-- Prepared films whose gross is more than 1.5 IQR away from the box.
WITH p AS (
  SELECT row_id, name, company, year, CAST(trunc(gross) AS BIGINT) AS gross
  FROM movies
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(score) AND NOT isnan(votes) AND NOT isnan(budget)
    AND NOT isnan(gross) AND NOT isnan(runtime)
), q AS (
  SELECT quantile_cont(gross::DOUBLE, 0.25) AS q1, quantile_cont(gross::DOUBLE, 0.75) AS q3 FROM p
)
SELECT p.*, CASE WHEN gross < q1 THEN 'low' ELSE 'high' END AS side
FROM p, q WHERE gross < q1 - 1.5 * (q3 - q1) OR gross > q3 + 1.5 * (q3 - q1)
ORDER BY gross DESC
