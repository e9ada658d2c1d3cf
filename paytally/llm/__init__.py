"""Preprocess text corpora for language model training.

The operators take DataFrames and read only their required columns, such as `doc_id` and `text`,
so other columns can have any name. Null text is treated as an empty string, text is never
truncated, and empty input produces empty output. No other part of the library depends on this one.
"""

import sys

from paytally.session import pickle_module_by_value

pickle_module_by_value(sys.modules[__name__])
