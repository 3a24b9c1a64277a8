"""Brute-force, single-machine reference implementations of operators that cannot be expressed in SQL."""
