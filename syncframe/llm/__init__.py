"""Spark jobs that turn a raw text corpus into training data for language models.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise, an operator

- returns one row per input row, even for null or duplicate ids, and no rows for empty input;
- treats null text as an empty string, and processes text of any length without truncation;
- decodes invalid UTF-8 bytes as U+FFFD, and writes that replacement if it modifies the text;
- ignores other columns, and overwrites any that share a name with one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
