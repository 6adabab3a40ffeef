"""Operators that turn a corpus of documents into training data for language models.

They take a DataFrame with a `text` column and, where rows need an id, an integer `doc_id`.
Unless an operator's docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a separate document, even if it is a duplicate or its id is null;
- other columns pass through unchanged, unless overwritten by an output column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
