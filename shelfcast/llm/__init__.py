"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* every column is nullable, and duplicate ids and duplicate rows are allowed;
* text is never truncated, regardless of length;
* other columns pass through unchanged, except that an output column overwrites an input column of the same name;
* empty input produces empty output with the usual schema;
* the result is independent of row order and partitioning.

Multi-pass operators scan their input more than once, so pass them a materialized table. They write intermediate
tables under ``spark.checkpoint.dir`` so that those tables survive executor loss.
"""
