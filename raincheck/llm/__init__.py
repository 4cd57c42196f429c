"""Operators that turn raw text into a training corpus for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` column and a
``text`` column, and returns the same rows with result columns added. All operators follow these rules:

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Offsets are zero-based and count code points. Span ends are exclusive.
* Other columns pass through, but are overwritten by a result column of the same name.
* Empty input produces an empty result with the usual schema.
* Documents are processed whole. A task holds about a megabyte of text at a time, or one larger document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
