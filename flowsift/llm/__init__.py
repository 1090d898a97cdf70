"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. `queries` applies each operator to the
corpus tables, and `documents` defines how all operators handle edge-case rows.
"""
