-- uses: messages
WITH quotes AS (SELECT * FROM messages)
-- include: cleaned
