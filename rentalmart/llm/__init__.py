"""Operators for preparing training text for language models.

Each module holds one operator on a table of documents; ``queries`` applies
them to a folder of tables. Row-wise operators read ``doc_id`` and ``text`` and
return one row per input row, so repeated rows stay repeated; further columns
of the input are ignored. A null text counts as an empty one unless an operator
says otherwise.
"""
