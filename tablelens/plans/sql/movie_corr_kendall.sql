-- Kendall tau-b by comparing every pair of rows.
WITH p AS (SELECT row_id, name, rating, genre, year, released, score, votes, director, writer, star, country, CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross, company, runtime, substr(released, 1, 4) AS yearcorrect FROM movies WHERE row_id IS NOT NULL AND name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL AND released IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND votes IS NOT NULL AND NOT isnan(votes) AND director IS NOT NULL AND writer IS NOT NULL AND star IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL AND NOT isnan(budget) AND gross IS NOT NULL AND NOT isnan(gross) AND company IS NOT NULL AND runtime IS NOT NULL AND NOT isnan(runtime)), l AS (
  SELECT row_id, col, CAST(val AS DOUBLE) AS val
  FROM (UNPIVOT p ON year, score, votes, budget, gross, runtime INTO NAME col VALUE val)
  WHERE NOT isnan(CAST(val AS DOUBLE))
), pr AS (
  SELECT a.row_id, a.col AS col_a, b.col AS col_b, a.val AS x, b.val AS y
  FROM l a JOIN l b ON a.row_id = b.row_id
), s AS (
  SELECT i.col_a, i.col_b,
         sum(sign(i.x - j.x) * sign(i.y - j.y)) AS concord,
         count(*) FILTER (WHERE i.x <> j.x) AS nx,
         count(*) FILTER (WHERE i.y <> j.y) AS ny
  FROM pr i JOIN pr j ON i.col_a = j.col_a AND i.col_b = j.col_b AND i.row_id < j.row_id
  GROUP BY i.col_a, i.col_b
)
SELECT col_a, col_b,
       CASE WHEN nx > 0 AND ny > 0
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, concord / sqrt(nx::DOUBLE * ny::DOUBLE))) END END AS corr
FROM s
