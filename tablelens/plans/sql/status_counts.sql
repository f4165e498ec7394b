-- Sizes of the admissions, the cohorts and the outcome lists.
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
SELECT 'accepted' AS status, count(*) AS n FROM accepted
UNION ALL SELECT 'enrolled', count(*) FROM st
UNION ALL SELECT 'current', count(*) FROM st WHERE status = 'current'
UNION ALL SELECT 'former', count(*) FROM st WHERE status = 'former'
UNION ALL SELECT 'alumni', count(*) FROM alumni
UNION ALL SELECT 'unretained', count(*) FROM unretained
UNION ALL SELECT 'expelled', count(*) FROM expelled
