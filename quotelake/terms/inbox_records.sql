-- uses: inbox
WITH objects AS (
    SELECT file_id, folder, file_name, make_timestamp(epoch_us(modified_at)) AS modified_at,
           (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS record
    FROM inbox
)
-- include: quotes_of_json
