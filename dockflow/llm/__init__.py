"""Corpus preparation for language-model training: filter, deduplicate, mix, shard and encode.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing
else in the library depends on this package.
"""

from dockflow.session import pickle_module_by_value

pickle_module_by_value(__name__)
