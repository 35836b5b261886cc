"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Documents have an integer `doc_id` and a `text` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and null or duplicate `doc_id` values are passed through;
- text is processed in full, regardless of length;
- each input row produces one output row, so duplicates are preserved and empty input yields empty output;
- other columns are preserved, except that an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
