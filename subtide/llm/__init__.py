"""Text corpus preparation for language model training.

``html_text``        main-content extraction from web pages using tag-path ratios
``toxicity``         convolutional toxicity classifier with per-language thresholds
``near_duplicates``  near-duplicate clustering with SuperMinHash and union-find
``decontamination``  detection of benchmark passages in training text
``secret_scan``      credential scanning
``licenses``         licence text and notice detection by Dice similarity to templates
``cross_entropy``    document scoring by similarity to a target corpus
``neighbours``       nearest-neighbour search with NN-descent and greedy graph search
``neighbour_recall`` search-width tuning until measured recall meets a target
``token_counts``     token totals updated incrementally from signed deltas
``token_feed``       batch and streaming updates to token totals from document changes
``mixing``           training mix sampling with a target weight per source
``queries``          jobs that run each of the above on a directory of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
