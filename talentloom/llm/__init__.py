"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns, and:

- ignores all other columns, so they cannot collide with its internal column names;
- treats null text as an empty string and never truncates text;
- drops rows with a null id, since they cannot be referenced;
- treats rows with the same id as one document, and emits its result once per input row;
- rejects conflicting texts for the same id, if it compares documents with each other or with a benchmark;
- returns an empty DataFrame with the usual schema for empty input.
"""
