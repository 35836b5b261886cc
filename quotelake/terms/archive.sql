-- Every archived row with its values, repeats included.
WITH texts AS (SELECT * FROM raw_quotes)
-- include: values_of_texts
