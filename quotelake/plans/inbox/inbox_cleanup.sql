-- uses: inbox
SELECT file_id, folder, file_name,
       CASE WHEN NOT is_eligible THEN 'ignored' WHEN records IS NULL THEN 'rejected' ELSE 'consumed' END AS outcome,
       coalesce(len(records), 0) AS n_records, NOT is_eligible AS still_in_inbox
FROM inbox
