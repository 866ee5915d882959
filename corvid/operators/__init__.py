"""Reusable DataFrame -> DataFrame operators.

Operators are lazy: they never collect, never create a session and take
column names as parameters.  Single Spark calls (``select``, ``where``,
``withColumnsRenamed``, ``F.lit`` ...) are used directly by the analyses and
have no wrapper here."""
