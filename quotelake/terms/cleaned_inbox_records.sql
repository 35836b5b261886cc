-- uses: inbox_records
WITH quotes AS (SELECT * FROM inbox_records)
-- include: cleaned
