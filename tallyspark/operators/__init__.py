"""DataFrame operators.  Each takes and returns DataFrames and adds no action.

Operators that work per series take ``by``: the key columns that identify one
series.  ``by=()`` is one series for the whole table.
"""
