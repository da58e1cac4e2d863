"""Brute-force Python reference implementations of queries that cannot be expressed in SQL.

They share no code with the library's implementations.
"""
