"""Text preprocessing for LLM training: filtering, deduplication, redaction and encoding.

Operators take a DataFrame and the name of its text column. Most return the input rows with result
columns added, overwriting any input column of the same name. Duplicate rows each get a result, and
an empty input produces an empty output. Texts are never truncated, but each must fit in a single
task's memory.
"""

from wordtide.runtime import register_pickle_by_value

# Classes used in tasks reference the library's shared helpers, so pickle the whole package by value.
register_pickle_by_value(__name__.partition(".")[0])
