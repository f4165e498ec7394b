-- Release date from 'Month D, YYYY' or 'YYYY-MM-DD' at the start of the text.
WITH m AS (
  SELECT row_id, released,
         regexp_extract(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4})', 1) AS mon,
         regexp_extract(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4})', 2) AS d,
         regexp_extract(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4})', 3) AS y,
         regexp_extract(released, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS iso
  FROM movies
), p AS (
  SELECT row_id, released,
         CASE WHEN mon <> '' THEN CAST(try_strptime(y || '-' || lpad(CAST(CASE mon WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS VARCHAR), 2, '0') || '-' || lpad(d, 2, '0'), '%Y-%m-%d') AS DATE)
              WHEN iso <> '' THEN CAST(try_strptime(iso, '%Y-%m-%d') AS DATE) END AS release_date
  FROM m
)
SELECT row_id, released, release_date,
       CAST(COALESCE(year(release_date), CASE WHEN regexp_full_match(released, '[0-9]{4}') THEN CAST(released AS INTEGER) END) AS INTEGER) AS release_year
FROM p
