-- Percentage of missing values per column, halves rounded to even.
WITH c AS (
 SELECT count(*) AS n,
  count(*) FILTER (WHERE row_id IS NULL) AS m1,
  count(*) FILTER (WHERE name IS NULL) AS m2,
  count(*) FILTER (WHERE rating IS NULL) AS m3,
  count(*) FILTER (WHERE genre IS NULL) AS m4,
  count(*) FILTER (WHERE year IS NULL) AS m5,
  count(*) FILTER (WHERE released IS NULL) AS m6,
  count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS m7,
  count(*) FILTER (WHERE votes IS NULL OR isnan(votes)) AS m8,
  count(*) FILTER (WHERE director IS NULL) AS m9,
  count(*) FILTER (WHERE writer IS NULL) AS m10,
  count(*) FILTER (WHERE star IS NULL) AS m11,
  count(*) FILTER (WHERE country IS NULL) AS m12,
  count(*) FILTER (WHERE budget IS NULL OR isnan(budget)) AS m13,
  count(*) FILTER (WHERE gross IS NULL OR isnan(gross)) AS m14,
  count(*) FILTER (WHERE company IS NULL) AS m15,
  count(*) FILTER (WHERE runtime IS NULL OR isnan(runtime)) AS m16
 FROM movies
), v AS (
 SELECT * FROM c, LATERAL (VALUES
  (1, 'row_id', m1),
  (2, 'name', m2),
  (3, 'rating', m3),
  (4, 'genre', m4),
  (5, 'year', m5),
  (6, 'released', m6),
  (7, 'score', m7),
  (8, 'votes', m8),
  (9, 'director', m9),
  (10, 'writer', m10),
  (11, 'star', m11),
  (12, 'country', m12),
  (13, 'budget', m13),
  (14, 'gross', m14),
  (15, 'company', m15),
  (16, 'runtime', m16)
 ) t(position, column_name, missing)
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CAST(round_even(CAST(100 AS DOUBLE) * missing / n, 0) AS INTEGER) AS pct_missing
FROM v
