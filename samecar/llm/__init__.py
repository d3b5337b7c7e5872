"""Prepare a text corpus for training language models: filter, deduplicate, scan, tokenize, pack and shard it.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless otherwise documented:

- every row is treated as a document, including duplicate rows and rows with a null id;
- null text is treated as empty, and texts are never truncated;
- empty input produces an empty result with the usual schema;
- extra columns, regardless of name, are ignored, or passed through if the operator returns documents.

Most operators scan their input more than once, so it should be materialized. A task holds a few megabytes of
text in memory at a time, or a single document if that is larger.

`queries` applies each operator to the tables under a root directory. Nothing outside this package imports it.
"""
