-- Every inbox file; `records` is null unless it is a snapshot.
SELECT * EXCLUDE (items),
       CASE WHEN is_eligible AND len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
            THEN items END AS records
FROM (
    SELECT *, ends_with(file_name, '.json') AND file_name != 'output.json' AS is_eligible,
           CASE WHEN json_valid(file_text) AND regexp_matches(file_text, '^\s*\[')
                THEN json_extract(file_text, '$[*]') END AS items
    FROM inbox_files
)
