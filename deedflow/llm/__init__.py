"""Operators that turn a corpus of documents into training data for language models.

The input is a DataFrame with an integer `doc_id` and a string `text` column. Unless an operator
documents otherwise:

- all input rows and columns are preserved, and output columns overwrite any with the same name;
- null text is treated as empty, and long texts are never truncated;
- IDs may be duplicated or null, and null IDs sort last;
- an empty input produces an empty output.

Intermediate tables are materialized under `spark.checkpoint.dir`, so they survive executor loss.
Nothing else in the library depends on this package.
"""
