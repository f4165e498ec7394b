-- Credit-weighted GPA of current students.
WITH enrolled AS (
  SELECT a.* FROM accepted a WHERE a.sid IN (SELECT sid FROM grades WHERE sid IS NOT NULL)
), exits AS (
  SELECT sid FROM alumni WHERE sid IS NOT NULL
  UNION SELECT sid FROM unretained WHERE sid IS NOT NULL
  UNION SELECT sid FROM expelled WHERE sid IS NOT NULL
), st AS (
  SELECT e.*, CASE WHEN e.sid IN (SELECT sid FROM exits) THEN 'former' ELSE 'current' END AS status
  FROM enrolled e
), graded AS (
  SELECT g.sid, g.term_id,
         CASE g.grade WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END AS points,
         CASE WHEN regexp_full_match(c.credits, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(c.credits) AS DOUBLE) END AS credits
  FROM grades g JOIN courses c ON g.course = c.course
), per AS (
  SELECT sid, CAST(round(CAST(CASE WHEN sum(credits) <> 0 THEN sum(points * credits) / sum(credits) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS gpa FROM graded GROUP BY sid
), cur AS (
  SELECT st.sid, st.first_name, st.last_name, st.major, per.gpa
  FROM st JOIN per ON st.sid = per.sid WHERE st.status = 'current'
)
SELECT * FROM cur ORDER BY gpa
