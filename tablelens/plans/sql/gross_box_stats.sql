-- Quartiles by linear interpolation, whiskers within 1.5 IQR, outliers beyond.
WITH p AS (SELECT row_id, name, rating, genre, year, released, score, votes, director, writer, star, country, CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross, company, runtime, substr(released, 1, 4) AS yearcorrect FROM movies WHERE row_id IS NOT NULL AND name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL AND released IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND votes IS NOT NULL AND NOT isnan(votes) AND director IS NOT NULL AND writer IS NOT NULL AND star IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL AND NOT isnan(budget) AND gross IS NOT NULL AND NOT isnan(gross) AND company IS NOT NULL AND runtime IS NOT NULL AND NOT isnan(runtime)), q AS (
  SELECT count(gross) AS n,
         quantile_cont(gross::DOUBLE, 0.25) AS q1,
         quantile_cont(gross::DOUBLE, 0.5) AS median,
         quantile_cont(gross::DOUBLE, 0.75) AS q3
  FROM p
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3,
       (SELECT min(gross)::DOUBLE FROM p WHERE gross >= f.lo) AS whisker_low,
       (SELECT max(gross)::DOUBLE FROM p WHERE gross <= f.hi) AS whisker_high,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE gross < f.lo OR gross > f.hi) AS n_outliers
FROM f
