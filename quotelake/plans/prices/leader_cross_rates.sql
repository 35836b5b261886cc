-- uses: ticks
WITH leader AS (SELECT coin FROM ticks WHERE rank_value = 1 GROUP BY coin ORDER BY count(*) DESC, coin LIMIT 1)
SELECT own.uuid, own.coin, own.quote_time, arg_max(lead.uuid, lead.tick_no) AS leader_uuid,
       arg_max(lead.dollars, lead.tick_no) AS leader_price, min(own.dollars) / leader_price AS cross_rate
FROM ticks own
LEFT JOIN (FROM ticks SEMI JOIN leader USING (coin)) lead
    ON lead.quote_time BETWEEN own.quote_time - INTERVAL 1 HOUR AND own.quote_time
WHERE own.coin != (SELECT coin FROM leader)
GROUP BY own.uuid, own.coin, own.quote_time
