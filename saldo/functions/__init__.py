"""Expressions for money, dates, account attributes and text parsing.

``parsing`` and ``csv_text`` build SQL strings rather than ``Column`` objects. They are applied to every
column of every table, and a SQL string takes one JVM call where a ``Column`` expression tree takes hundreds.
"""
