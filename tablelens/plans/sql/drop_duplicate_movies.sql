-- One listing per set of rows equal in every column but the row id.
SELECT min(row_id) AS row_id, name, rating, genre, year, released, score, votes, director, writer, star, country, budget, gross, company, runtime
FROM movies
GROUP BY name, rating, genre, year, released, score, votes, director, writer, star, country, budget, gross, company, runtime
