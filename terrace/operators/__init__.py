"""Generic, table-agnostic DataFrame operators, usable with ``df.transform``.

An ``order_by`` argument is a column name or a list of column names, each optionally followed by `` desc``.
"""
