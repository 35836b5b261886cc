-- uses: inbox_records, messages
WITH traced AS (
    SELECT file_id, pos, quote_time,
           quote_time IS NOT NULL AND uuid IN (SELECT uuid FROM messages WHERE uuid IS NOT NULL) AS is_published
    FROM inbox_records
)
SELECT file_id, file_name, count(pos) AS n_records, count(pos) FILTER (quote_time IS NULL) AS n_untraceable,
       count(pos) FILTER (is_published) AS n_published,
       CASE WHEN n_records = 0 THEN 'empty' WHEN n_published = n_records THEN 'complete'
            WHEN n_published = 0 THEN 'pending' ELSE 'partial' END AS status,
       min(pos) FILTER (NOT is_published) AS resume_pos
FROM inbox LEFT JOIN traced USING (file_id)
WHERE records IS NOT NULL
GROUP BY file_id, file_name
