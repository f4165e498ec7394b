-- Grades given and letter shares per instructor listing.
WITH s AS (
  SELECT fid, count(*) AS N,
         count(*) FILTER (WHERE grade = 'A') AS countA, count(*) FILTER (WHERE grade = 'B') AS countB, count(*) FILTER (WHERE grade = 'C') AS countC, count(*) FILTER (WHERE grade = 'D') AS countD, count(*) FILTER (WHERE grade = 'F') AS countF
  FROM grades GROUP BY fid
), igd AS (
  SELECT s.fid, f.first_name, f.last_name, f.dept, s.N,
         CAST((2 * (countA) * 100 + (N)) // (2 * (N)) AS DOUBLE) / 100 AS propA, CAST((2 * (countB) * 100 + (N)) // (2 * (N)) AS DOUBLE) / 100 AS propB, CAST((2 * (countC) * 100 + (N)) // (2 * (N)) AS DOUBLE) / 100 AS propC, CAST((2 * (countD) * 100 + (N)) // (2 * (N)) AS DOUBLE) / 100 AS propD, CAST((2 * (countF) * 100 + (N)) // (2 * (N)) AS DOUBLE) / 100 AS propF
  FROM s JOIN faculty f ON s.fid = f.fid
)
SELECT * FROM igd
