-- Grades given and share of A per instructor and normalised term.
SELECT fid, upper(trim(term_id)) AS term, count(*) AS N,
       CAST((2 * count(*) FILTER (WHERE grade = 'A') * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS propA
FROM grades
WHERE fid IS NOT NULL
GROUP BY fid, upper(trim(term_id))
ORDER BY fid, term
