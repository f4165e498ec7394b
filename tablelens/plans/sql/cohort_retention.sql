-- Active students per admission cohort and term.
WITH s AS (
  SELECT sid, min(upper(trim(acc_term_id))) AS cohort_term FROM accepted WHERE sid IS NOT NULL GROUP BY sid
), n AS (SELECT cohort_term, count(*) AS n_students FROM s GROUP BY cohort_term), a AS (
  SELECT cohort_term, upper(trim(g.term_id)) AS term_id, count(DISTINCT g.sid) AS n_active
  FROM grades g JOIN s USING (sid)
  WHERE upper(trim(g.term_id)) >= cohort_term
  GROUP BY ALL
)
SELECT cohort_term, term_id, n_students, n_active,
       CAST((2 * n_active * 10000 + n_students) // (2 * n_students) AS DOUBLE) / 10000 AS retention
FROM a JOIN n USING (cohort_term)
