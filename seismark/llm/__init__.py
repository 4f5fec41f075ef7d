"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame and returns the same rows with its
output columns appended. All operators follow these conventions:

- Texts are never truncated, and null text is treated as an empty string. Each task needs memory for
  a few megabytes of text at a time, or for the longest single text if that is larger.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- An empty input produces an empty result with the same columns.
- Operators that compare documents require an integer id; see ``frames.deduplicate_by_id`` for how
  null and duplicate ids are handled. All other operators process each row independently.
"""

from seismark.session import register_pickle_by_value

register_pickle_by_value(__name__)
