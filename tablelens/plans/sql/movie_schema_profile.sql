-- Columns of the raw catalogue with their type names.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name = 'movies'
ORDER BY ordinal_position
