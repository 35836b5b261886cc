WITH files AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS written_day, is_committed,
           coalesce(strlen(file_text), 0) AS bytes,
           [line FOR line IN string_split(coalesce(file_text, ''), chr(10)) IF regexp_matches(line, '\S')] AS lines,
           len([1 FOR line IN lines IF json_valid(line) AND regexp_matches(line, '^\s*\{')]) AS records
    FROM lake_files
)
SELECT written_day, is_committed, count(*) AS n_files, count(*) FILTER (bytes = 0) AS n_empty_files,
       sum(bytes)::BIGINT AS total_bytes, max(bytes) AS largest_bytes, sum(records)::BIGINT AS n_records,
       sum(len(lines) - records)::BIGINT AS n_unreadable
FROM files
GROUP BY written_day, is_committed
