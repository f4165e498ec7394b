-- Graduates per number of distinct terms attended.
WITH s AS (
  SELECT sid, count(DISTINCT term_id) AS n_terms FROM grades
  WHERE sid IN (SELECT sid FROM alumni WHERE sid IS NOT NULL)
  GROUP BY sid
)
SELECT n_terms, count(*) AS n_alumni FROM s GROUP BY n_terms ORDER BY n_terms
