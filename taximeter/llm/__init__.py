"""Operators for preparing language-model training data from text tables.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
their parameters; ``jobs`` applies them to the landed ``documents`` and
``conversations`` tables. Nothing else in the package depends on this one.
"""
