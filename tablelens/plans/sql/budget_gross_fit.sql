-- Least-squares line of budget (y) on gross (x).
WITH p AS (SELECT row_id, name, rating, genre, year, released, score, votes, director, writer, star, country, CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross, company, runtime, substr(released, 1, 4) AS yearcorrect FROM movies WHERE row_id IS NOT NULL AND name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL AND released IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND votes IS NOT NULL AND NOT isnan(votes) AND director IS NOT NULL AND writer IS NOT NULL AND star IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL AND NOT isnan(budget) AND gross IS NOT NULL AND NOT isnan(gross) AND company IS NOT NULL AND runtime IS NOT NULL AND NOT isnan(runtime)), s AS (
  SELECT regr_count(budget::DOUBLE, gross::DOUBLE) AS n,
         regr_sxx(budget::DOUBLE, gross::DOUBLE) AS sxx,
         regr_syy(budget::DOUBLE, gross::DOUBLE) AS syy,
         regr_slope(budget::DOUBLE, gross::DOUBLE) AS slope,
         regr_intercept(budget::DOUBLE, gross::DOUBLE) AS intercept,
         corr(budget::DOUBLE, gross::DOUBLE) AS r
  FROM p
)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN r * r END AS r2
FROM s
