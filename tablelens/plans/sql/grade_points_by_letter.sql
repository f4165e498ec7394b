-- Points and row count of each grade spelling.
SELECT grade,
       CAST(CASE grade WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END AS INTEGER) AS points,
       count(*) AS n
FROM grades GROUP BY grade
