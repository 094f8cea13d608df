"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with `doc_id` (an integer) and `text`, and reads other columns only
if its docstring names them, so extra columns never cause name collisions. Texts are processed in
full, null text is treated as empty, and empty input produces empty output.

Per-document operators return one row per input row. Cross-document operators first make ids
unique, as described in `corpus.assign_doc_ids`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
