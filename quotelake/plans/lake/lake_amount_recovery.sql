-- uses: lake_records
WITH split AS (
    SELECT uuid, symbol, market_cap,
           [string_split(nullif(digits, ''), ' ') FOR digits IN [
               regexp_extract(price, '^ *([0-9]+( [0-9]+)*) *$', 1),
               regexp_extract(market_cap, '^ *([0-9]+( [0-9]+)*)[KMBT]? *$', 1),
               replace(regexp_extract(volume_24h, '^ *([0-9]+( [0-9]+)*) *$', 1), ' ', '')
           ]] AS all_groups,
           [if(len(parts) = 1, parts[1], array_to_string(parts[:-2], '') || '.' || parts[-1])
            FOR parts IN all_groups] AS numbers,
           [CASE WHEN regexp_full_match(number, '[0-9]{1,14}(\.[0-9]{1,12})?') THEN number::DECIMAL(38, 12) END
            FOR number IN numbers] AS recovered
    FROM lake_records
)
SELECT uuid, symbol, recovered[1] AS price,
       recovered[2] * (1000 ** instr('KMBT', right(trim(split.market_cap), 1)))::BIGINT AS market_cap,
       recovered[3] AS volume_24h
FROM split
