"""Text preprocessing for language model training: filtering, deduplication, redaction, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row is a separate document, even if its ``doc_id`` is null or the row is a duplicate;
* empty input produces an empty result with the usual schema;
* extra columns may have any name: reports drop them and filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
