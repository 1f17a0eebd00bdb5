"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- rows with a null id are dropped, since no result could reference them;
- null text is treated as an empty string, and text is never truncated;
- rows with duplicate ids are treated as separate documents that share the id;
- other columns are ignored regardless of name, and empty input produces an empty result.

Nothing outside this package depends on it.
"""
