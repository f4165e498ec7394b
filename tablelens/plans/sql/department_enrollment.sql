-- Term enrolments per department, share of all term enrolments.
WITH t AS (SELECT * FROM grades WHERE term_id = '2021A'), d AS (
  SELECT c.dept, count(*) AS n_students FROM t JOIN courses c ON t.course = c.course GROUP BY c.dept
)
SELECT dept, n_students, CAST((2 * (n_students) * 10000 + ((SELECT count(*) FROM t))) // (2 * ((SELECT count(*) FROM t))) AS DOUBLE) / 10000 AS prop
FROM d ORDER BY prop DESC
