"""Brute-force reference implementations of the jobs in plain Python.

They process one row or response at a time and share no code or declarations with the library,
so they serve as an independent check of its results.
"""
