-- uses: ticks
-- Doubles decide only for prices whose products don't fit a decimal.
SELECT own.uuid, own.coin, own.quote_time, base.uuid AS base_uuid, own.change_24h_value::DOUBLE AS reported_change,
       100 * (own.price_value - base.price_value)::DOUBLE / base.dollars AS computed_change,
       coalesce(
           try(abs(100 * (own.price_value - base.price_value) - own.change_24h_value * base.price_value)
               > 2 * base.price_value),
           abs(computed_change - reported_change) > 2
       ) AS is_mismatch
FROM ticks own
JOIN ticks base ON base.coin = own.coin
    AND base.quote_time BETWEEN own.quote_time - INTERVAL 25 HOUR AND own.quote_time - INTERVAL 24 HOUR
WHERE own.change_24h_value IS NOT NULL
QUALIFY base.tick_no = max(base.tick_no) OVER (PARTITION BY own.uuid)
