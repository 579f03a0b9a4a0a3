"""Batch jobs and reports.

Each is a function of a session and a source that returns a DataFrame. Jobs that store their result
also take a ``target``; without one they use a work folder that ends with the application. The
``sql`` module of each package states the same results in plain DuckDB SQL, which tests compare.
"""
