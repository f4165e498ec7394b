-- Current students and share per major.
WITH enrolled AS (
  SELECT a.* FROM accepted a WHERE a.sid IN (SELECT sid FROM grades WHERE sid IS NOT NULL)
), exits AS (
  SELECT sid FROM alumni WHERE sid IS NOT NULL
  UNION SELECT sid FROM unretained WHERE sid IS NOT NULL
  UNION SELECT sid FROM expelled WHERE sid IS NOT NULL
), st AS (
  SELECT e.*, CASE WHEN e.sid IN (SELECT sid FROM exits) THEN 'former' ELSE 'current' END AS status
  FROM enrolled e
), m AS (
  SELECT major, count(*) AS n_students FROM st WHERE status = 'current' GROUP BY major
)
SELECT major, n_students, CAST((2 * (n_students) * 10000 + ((SELECT sum(n_students) FROM m))) // (2 * ((SELECT sum(n_students) FROM m))) AS DOUBLE) / 10000 AS prop
FROM m ORDER BY prop DESC
