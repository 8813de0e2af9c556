"""Batch jobs that read from a lake, apply the transformations in ``plans`` and write the results."""
