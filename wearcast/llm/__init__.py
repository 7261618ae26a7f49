"""Operators that prepare text corpora for training language models.

They take DataFrames; ``wearcast.llm.queries`` applies them to stored tables. The rest of the
library does not depend on this package.
"""
