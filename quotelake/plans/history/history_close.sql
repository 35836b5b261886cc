-- uses: history_versions
SELECT coin, uuid, start_date, min(price) AS price, lead(start_date, 1, ' ') OVER later AS end_date,
       if(lead(start_date) OVER later IS NULL, 'Y', 'N') AS is_current
FROM history_versions
GROUP BY coin, uuid, start_date
WINDOW later AS (PARTITION BY coin ORDER BY start_date, uuid)
