"""Structured Streaming versions of the batch jobs.

Results are independent of micro-batch boundaries and input order. A query restarted on the same
lake resumes from its checkpoint without losing or duplicating rows.
"""
