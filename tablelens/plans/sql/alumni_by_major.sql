-- Former students who graduated, per major.
WITH enrolled AS (
  SELECT a.* FROM accepted a WHERE a.sid IN (SELECT sid FROM grades WHERE sid IS NOT NULL)
), exits AS (
  SELECT sid FROM alumni WHERE sid IS NOT NULL
  UNION SELECT sid FROM unretained WHERE sid IS NOT NULL
  UNION SELECT sid FROM expelled WHERE sid IS NOT NULL
), st AS (
  SELECT e.*, CASE WHEN e.sid IN (SELECT sid FROM exits) THEN 'former' ELSE 'current' END AS status
  FROM enrolled e
)
SELECT major, count(*) AS n_alumni FROM st
WHERE status = 'former' AND sid IN (SELECT sid FROM alumni WHERE sid IS NOT NULL)
GROUP BY major ORDER BY major
