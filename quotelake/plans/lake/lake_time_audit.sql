-- uses: lake_records
SELECT quote_day,
       CASE WHEN strftime(stored, '%Y-%m-%d %H:%M:%S') = dates || ' ' || hours
            THEN date_diff('second', date_trunc('second', quote_time), stored) END AS offset_seconds,
       count(*) AS n_records, count(*) FILTER (dates != quote_day::VARCHAR) AS n_on_wrong_day
FROM (SELECT *, try_strptime(dates || ' ' || hours, '%Y-%m-%d %H:%M:%S') AS stored FROM lake_records)
WHERE quote_time IS NOT NULL
GROUP BY ALL
