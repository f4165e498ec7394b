-- Films for which no other film is at least as good in budget, score and gross and better in one.
WITH f AS (
  SELECT row_id, name, year, company, budget, score, gross FROM movies
  WHERE isfinite(budget) AND isfinite(score) AND isfinite(gross)
)
SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM f o
  WHERE o.budget <= f.budget AND o.score >= f.score AND o.gross >= f.gross
    AND (o.budget < f.budget OR o.score > f.score OR o.gross > f.gross)
)
