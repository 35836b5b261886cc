-- uses: message_ticks
SELECT own.coin, own.uuid, own.quote_time, own.dollars AS price, earlier.quote_time AS previous_time,
       earlier.dollars AS previous_price, own.dollars / earlier.dollars - 1 AS jump
FROM message_ticks own JOIN message_ticks earlier ON earlier.coin = own.coin AND earlier.tick_no = own.tick_no - 1
WHERE 20 * abs(own.price_value - earlier.price_value) >= earlier.price_value
