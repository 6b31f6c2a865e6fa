"""Text corpus preparation for language-model training: scanning, filtering, deduplication, mixing, encoding.

Nothing else in the library depends on this package.
"""

from gridloom.scaling.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
