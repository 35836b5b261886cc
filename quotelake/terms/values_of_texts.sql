-- The rows of `texts` with their quote time, collector, coin, name and exact values.
SELECT * EXCLUDE (bare, digits, is_timed),
       CASE WHEN is_timed THEN make_timestamp(
           ('0x' || digits[14:16] || digits[9:12] || digits[1:8])::BIGINT // 10 - 12219292800000000
       ) END AS quote_time,
       quote_time::DATE AS quote_day,
       CASE WHEN is_timed THEN lower(digits[21:32]) END AS collector,
       nullif(nullif(trim(symbol, ' '), ''), 'N/A') AS coin,
       nullif(nullif(trim(coin_name, ' '), ''), 'N/A') AS name,
       nullif(regexp_extract(coin_rank, '^ *([0-9]{1,9}) *$', 1), '')::INT AS rank_value,
       [CASE WHEN regexp_full_match(text,
                 ' *\$([0-9]{1,14}|[0-9]{1,3}(,[0-9]{3}){1,3}|[0-9]{1,2}(,[0-9]{3}){4})(\.[0-9]{1,12})?[KMBT]? *')
             THEN regexp_replace(text, '[^0-9.]', '', 'g')::DECIMAL(38, 12)
                  * (1000 ** instr('KMBT', right(trim(text), 1)))::BIGINT END
        FOR text IN [price, market_cap, volume_24h]] AS amounts,
       [CASE WHEN regexp_full_match(text,
                 ' *-?([0-9]{1,14}|[0-9]{1,3}(,[0-9]{3}){1,3}|[0-9]{1,2}(,[0-9]{3}){4})(\.[0-9]{1,12})? *')
             THEN replace(text, ',', '')::DECIMAL(38, 12) END
        FOR text IN [change_1h, change_24h, change_7d]] AS changes,
       amounts[1] AS price_value, amounts[2] AS cap_value, amounts[3] AS volume_value,
       changes[1] AS change_1h_value, changes[2] AS change_24h_value, changes[3] AS change_7d_value,
       price_value::VARCHAR::DOUBLE AS dollars
FROM (
    SELECT *,
           regexp_replace(regexp_replace(uuid, '^urn:uuid:', ''), '^\{(.*)\}$', '\1') AS bare,
           replace(bare, '-', '') AS digits,
           regexp_full_match(digits, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}') AS is_timed
    FROM texts
)
