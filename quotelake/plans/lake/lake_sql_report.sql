-- uses: lake_records
SELECT dates, symbol, count(*) AS n_records, count(DISTINCT uuid) AS n_quotes,
       min(hours) AS first_hours, max(hours) AS last_hours, min(rank_value) AS best_rank,
       last(price ORDER BY hours NULLS FIRST, uuid NULLS FIRST, price NULLS FIRST) AS last_price
FROM lake_records
WHERE dates IS NOT NULL AND symbol IS NOT NULL
GROUP BY dates, symbol
