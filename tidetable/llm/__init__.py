"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
all process texts of any length without truncation, treat null text as an empty string, and return
an empty result for empty input. Extra input columns never affect the result, regardless of their
names: functions that filter documents pass them through unchanged, and the rest drop them unless
documented otherwise. Each function documents how it handles null ids, ties and duplicate rows.

``jobs`` runs the operators on a data directory. Nothing else in the library imports this package.
"""
