"""Generic DataFrame operators, parameterized by column name and independent of valuation logic.

Column names that begin with an underscore are reserved for intermediate results.
"""
