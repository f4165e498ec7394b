-- Enrolments recorded with more than one grade spelling.
SELECT upper(trim(term_id)) AS term_id, course, sid, count(*) AS n_rows,
       string_agg(DISTINCT grade, ',' ORDER BY grade) AS grades
FROM grades
WHERE sid IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT grade) > 1
ORDER BY ALL
