-- uses: lake_records
WITH members AS (
    SELECT key, if(type LIKE '%BIGINT', if(try_cast(value AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT'), type) AS kind
    FROM lake_records, json_each(record)
)
SELECT key AS column_name,
       CASE string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind != 'NULL')
           WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT,DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct' ELSE 'string'
       END AS data_type,
       count(*) FILTER (kind != 'NULL') AS filled_records, (SELECT count(*) FROM lake_records) AS total_records
FROM members
GROUP BY key
