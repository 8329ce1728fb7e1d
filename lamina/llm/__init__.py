"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters, and a query function of (spark, sf_dir) that applies it
to a whole table. Nothing outside this subpackage imports it.
"""
