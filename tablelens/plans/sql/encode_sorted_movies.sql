-- Text columns replaced by 0-based positions in sorted order of their distinct values.
SELECT row_id, CASE WHEN name IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY name IS NULL ORDER BY name) - 1 END AS name, CASE WHEN rating IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY rating IS NULL ORDER BY rating) - 1 END AS rating, CASE WHEN genre IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY genre IS NULL ORDER BY genre) - 1 END AS genre, year, CASE WHEN released IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY released IS NULL ORDER BY released) - 1 END AS released, score, votes, CASE WHEN director IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY director IS NULL ORDER BY director) - 1 END AS director, CASE WHEN writer IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY writer IS NULL ORDER BY writer) - 1 END AS writer, CASE WHEN star IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY star IS NULL ORDER BY star) - 1 END AS star, CASE WHEN country IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY country IS NULL ORDER BY country) - 1 END AS country, budget, gross, CASE WHEN company IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY company IS NULL ORDER BY company) - 1 END AS company, runtime, CASE WHEN yearcorrect IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY yearcorrect IS NULL ORDER BY yearcorrect) - 1 END AS yearcorrect FROM (SELECT row_id, name, rating, genre, year, released, score, votes, director, writer, star, country, CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross, company, runtime, substr(released, 1, 4) AS yearcorrect FROM movies WHERE row_id IS NOT NULL AND name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL AND released IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND votes IS NOT NULL AND NOT isnan(votes) AND director IS NOT NULL AND writer IS NOT NULL AND star IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL AND NOT isnan(budget) AND gross IS NOT NULL AND NOT isnan(gross) AND company IS NOT NULL AND runtime IS NOT NULL AND NOT isnan(runtime))
