"""Operators that prepare a text corpus for language model training. See this package's README.md."""

from barsmith.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
