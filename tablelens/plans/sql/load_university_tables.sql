-- Row count of each university table.
SELECT 'accepted' AS "table", count(*) AS n FROM accepted
UNION ALL
SELECT 'alumni' AS "table", count(*) AS n FROM alumni
UNION ALL
SELECT 'courses' AS "table", count(*) AS n FROM courses
UNION ALL
SELECT 'expelled' AS "table", count(*) AS n FROM expelled
UNION ALL
SELECT 'faculty' AS "table", count(*) AS n FROM faculty
UNION ALL
SELECT 'grades' AS "table", count(*) AS n FROM grades
UNION ALL
SELECT 'unretained' AS "table", count(*) AS n FROM unretained
