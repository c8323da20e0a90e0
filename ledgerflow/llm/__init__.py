"""Preparing text corpora for language-model training, as Spark jobs.

Operators take DataFrames and keep general interfaces; ``queries`` applies each of them to
a folder of landed tables. Nothing outside this package imports it.
"""
