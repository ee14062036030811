"""Operators for preparing text corpora as training data.

Each module holds one operator over a table of documents
(``doc_id, text, lang, source, n_chars``); ``queries`` applies them to a whole
stored table.  The package's executor-side code travels with its tasks.
"""

import sys

from epicurve.executors import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
