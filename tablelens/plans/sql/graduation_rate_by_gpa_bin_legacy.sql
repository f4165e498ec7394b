-- Graduation rate per band under the older, shifted band labels.
WITH enrolled AS (
  SELECT a.* FROM accepted a WHERE a.sid IN (SELECT sid FROM grades WHERE sid IS NOT NULL)
), exits AS (
  SELECT sid FROM alumni WHERE sid IS NOT NULL
  UNION SELECT sid FROM unretained WHERE sid IS NOT NULL
  UNION SELECT sid FROM expelled WHERE sid IS NOT NULL
), st AS (
  SELECT e.*, CASE WHEN e.sid IN (SELECT sid FROM exits) THEN 'former' ELSE 'current' END AS status
  FROM enrolled e
), interm AS (
  SELECT g.* FROM grades g JOIN accepted a ON g.sid = a.sid AND g.term_id = a.acc_term_id
), graded AS (
  SELECT g.sid, g.term_id,
         CASE g.grade WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END AS points,
         CASE WHEN regexp_full_match(c.credits, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(c.credits) AS DOUBLE) END AS credits
  FROM interm g JOIN courses c ON g.course = c.course
), ftg AS (
  SELECT sid, CAST(round(CAST(CASE WHEN sum(credits) <> 0 THEN sum(points * credits) / sum(credits) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS first_term_gpa FROM graded GROUP BY sid
), a AS (
  SELECT CASE WHEN first_term_gpa = 0 THEN '[3,4]'
            WHEN first_term_gpa > 0 AND first_term_gpa < 2 THEN '[0,1)'
            WHEN first_term_gpa >= 2 AND first_term_gpa < 3 THEN '[1,2)'
            WHEN first_term_gpa >= 3 AND first_term_gpa < 4 THEN '[2,3)'
            WHEN first_term_gpa = 4 THEN '[3,4]' END AS gpa_bin, count(*) AS n_alumni
  FROM ftg WHERE sid IN (SELECT sid FROM alumni WHERE sid IS NOT NULL) GROUP BY gpa_bin
), f AS (
  SELECT CASE WHEN first_term_gpa = 0 THEN '[3,4]'
            WHEN first_term_gpa > 0 AND first_term_gpa < 2 THEN '[0,1)'
            WHEN first_term_gpa >= 2 AND first_term_gpa < 3 THEN '[1,2)'
            WHEN first_term_gpa >= 3 AND first_term_gpa < 4 THEN '[2,3)'
            WHEN first_term_gpa = 4 THEN '[3,4]' END AS gpa_bin, count(*) AS n_former
  FROM ftg WHERE sid IN (SELECT sid FROM st WHERE status = 'former') GROUP BY gpa_bin
)
SELECT a.gpa_bin, a.n_alumni, f.n_former, CAST((2 * (a.n_alumni) * 10000 + (f.n_former)) // (2 * (f.n_former)) AS DOUBLE) / 10000 AS grad_rate
FROM a JOIN f ON a.gpa_bin = f.gpa_bin ORDER BY a.gpa_bin
