-- The lines of committed lake files that are JSON objects.
WITH objects AS (
    SELECT CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record,
           record ->> 'dates' AS dates, record ->> 'hours' AS hours
    FROM (SELECT unnest(string_split(file_text, chr(10))) AS line FROM lake_files WHERE is_committed)
    WHERE record IS NOT NULL
)
-- include: quotes_of_json
