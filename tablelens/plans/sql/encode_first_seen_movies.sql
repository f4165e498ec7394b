-- Every column but the row id replaced by 0-based order of first appearance by row id.
SELECT row_id, CASE WHEN name IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY name IS NULL ORDER BY first_name) - 1 END AS name, CASE WHEN rating IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY rating IS NULL ORDER BY first_rating) - 1 END AS rating, CASE WHEN genre IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY genre IS NULL ORDER BY first_genre) - 1 END AS genre, CASE WHEN year IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY year IS NULL ORDER BY first_year) - 1 END AS year, CASE WHEN released IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY released IS NULL ORDER BY first_released) - 1 END AS released, CASE WHEN score IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY score IS NULL ORDER BY first_score) - 1 END AS score, CASE WHEN votes IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY votes IS NULL ORDER BY first_votes) - 1 END AS votes, CASE WHEN director IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY director IS NULL ORDER BY first_director) - 1 END AS director, CASE WHEN writer IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY writer IS NULL ORDER BY first_writer) - 1 END AS writer, CASE WHEN star IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY star IS NULL ORDER BY first_star) - 1 END AS star, CASE WHEN country IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY country IS NULL ORDER BY first_country) - 1 END AS country, CASE WHEN budget IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY budget IS NULL ORDER BY first_budget) - 1 END AS budget, CASE WHEN gross IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY gross IS NULL ORDER BY first_gross) - 1 END AS gross, CASE WHEN company IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY company IS NULL ORDER BY first_company) - 1 END AS company, CASE WHEN runtime IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY runtime IS NULL ORDER BY first_runtime) - 1 END AS runtime, CASE WHEN yearcorrect IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY yearcorrect IS NULL ORDER BY first_yearcorrect) - 1 END AS yearcorrect FROM (SELECT *, min(row_id) OVER (PARTITION BY name) AS first_name, min(row_id) OVER (PARTITION BY rating) AS first_rating, min(row_id) OVER (PARTITION BY genre) AS first_genre, min(row_id) OVER (PARTITION BY year) AS first_year, min(row_id) OVER (PARTITION BY released) AS first_released, min(row_id) OVER (PARTITION BY score) AS first_score, min(row_id) OVER (PARTITION BY votes) AS first_votes, min(row_id) OVER (PARTITION BY director) AS first_director, min(row_id) OVER (PARTITION BY writer) AS first_writer, min(row_id) OVER (PARTITION BY star) AS first_star, min(row_id) OVER (PARTITION BY country) AS first_country, min(row_id) OVER (PARTITION BY budget) AS first_budget, min(row_id) OVER (PARTITION BY gross) AS first_gross, min(row_id) OVER (PARTITION BY company) AS first_company, min(row_id) OVER (PARTITION BY runtime) AS first_runtime, min(row_id) OVER (PARTITION BY yearcorrect) AS first_yearcorrect FROM (SELECT row_id, name, rating, genre, year, released, score, votes, director, writer, star, country, CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross, company, runtime, substr(released, 1, 4) AS yearcorrect FROM movies WHERE row_id IS NOT NULL AND name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL AND released IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND votes IS NOT NULL AND NOT isnan(votes) AND director IS NOT NULL AND writer IS NOT NULL AND star IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL AND NOT isnan(budget) AND gross IS NOT NULL AND NOT isnan(gross) AND company IS NOT NULL AND runtime IS NOT NULL AND NOT isnan(runtime)))
