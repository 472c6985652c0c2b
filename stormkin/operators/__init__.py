"""Operators that take and return DataFrames. File I/O is handled by the jobs.

Raw records flow through ``flights``, ``series``, ``distances`` and ``matrix``, and then on to
``neighbors``, ``clustering``, ``classification`` or ``learning``.
``ranking``, ``spread`` and ``tiles`` provide helpers for handling key skew and balancing pairwise work.
"""
