"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`; vectors have a `vec_id` and an
`embedding`. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only dependencies such as NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
