"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated;
* ids are only passed through, so they may be null or duplicated, and each row gets its own result;
* other columns are ignored regardless of name, and filters pass them through unchanged;
* empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
