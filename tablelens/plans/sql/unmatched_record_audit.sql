-- References of the university records that are NULL or lead nowhere.
WITH r AS (
  SELECT 'grades' AS "table", 'sid' AS column_name, CAST(sid AS VARCHAR) AS value, sid IN (SELECT sid FROM accepted) AS known FROM grades
  UNION ALL SELECT 'grades', 'fid', CAST(fid AS VARCHAR), fid IN (SELECT fid FROM faculty) FROM grades
  UNION ALL SELECT 'grades', 'course', course, course IN (SELECT course FROM courses) FROM grades
  UNION ALL SELECT 'alumni', 'sid', CAST(sid AS VARCHAR), sid IN (SELECT sid FROM accepted) FROM alumni
  UNION ALL SELECT 'unretained', 'sid', CAST(sid AS VARCHAR), sid IN (SELECT sid FROM accepted) FROM unretained
  UNION ALL SELECT 'expelled', 'sid', CAST(sid AS VARCHAR), sid IN (SELECT sid FROM accepted) FROM expelled
)
SELECT "table", column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT known) AS n_unmatched,
       count(DISTINCT value) FILTER (WHERE NOT known) AS n_unmatched_values
FROM r GROUP BY "table", column_name
