"""Training corpus preparation: text extraction, filtering, deduplication, mixing, packing and search.

Nothing else in the library depends on this subpackage. Operators that add columns preserve all input rows and
columns. An input column is replaced only if it has the same name as one of the operator's output columns.
"""
