-- uses: history_versions, cleaned_messages
WITH versions AS (
    SELECT * FROM (
        SELECT coin, uuid, start_date, min(price) AS price, 'table' AS origin FROM history_versions GROUP BY ALL
        UNION ALL
        SELECT coin, uuid, start_date, min(price), 'topic' FROM cleaned_messages
        WHERE coin IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
    )
    QUALIFY origin = min(origin) OVER (PARTITION BY coin, uuid, start_date)
)
SELECT coin, uuid, start_date, price, lead(start_date, 1, ' ') OVER later AS end_date,
       if(lead(start_date) OVER later IS NULL, 'Y', 'N') AS is_current, origin
FROM versions
WINDOW later AS (PARTITION BY coin ORDER BY start_date, uuid)
