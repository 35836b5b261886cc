-- The rows of `objects` with the texts and values of their quote.
, texts AS (
-- include: fields_of_json
)
-- include: values_of_texts
