"""Operators that turn a text corpus into training data for language models.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables. Unless
documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are never truncated, regardless of length.
* Duplicate rows produce duplicate results, and empty input produces empty output.
* Only the columns named in the call are read. An operator that adds columns to its input overwrites
  columns of the same name and passes all others through, including nulls.

Nothing else in the library imports this package.
"""

from orbitgauge.session import pickle_module_by_value

pickle_module_by_value(__name__)
