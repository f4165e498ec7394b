-- What each course requires, directly or through other courses, and when it can be taken.
WITH RECURSIVE need AS (
  SELECT DISTINCT course, trim(code) AS code FROM (SELECT course, unnest(string_split(prereq, ',')) AS code FROM courses) WHERE trim(code) <> ''
), chain AS (
  SELECT course, code FROM need
  UNION
  SELECT c.course, n.code FROM chain c JOIN need n ON n.course = c.code
), stuck AS (
  SELECT course FROM chain WHERE code IN (SELECT course FROM chain WHERE course = code)
), depth AS (
  SELECT course, 2 AS term, code FROM need WHERE course NOT IN (SELECT course FROM stuck)
  UNION
  SELECT d.course, d.term + 1, n.code FROM depth d JOIN need n ON n.course = d.code
)
SELECT c.course, (SELECT count(*) FROM chain n WHERE n.course = c.course AND n.code <> c.course) AS n_required,
       CASE WHEN c.course NOT IN (SELECT course FROM stuck) THEN COALESCE((SELECT max(term) FROM depth d WHERE d.course = c.course), 1) END AS earliest_term,
       EXISTS (SELECT 1 FROM chain n WHERE n.course = c.course AND n.code = c.course) AS circular
FROM (SELECT DISTINCT course FROM courses) c
