"""Valuation logic, expressed as DataFrame transformations.

Plans neither read nor write tables. They are lazy, except that those which need two passes over
their input materialize the first pass in scratch space.
"""
