"""Preparing a text corpus for language-model training, on Spark.

Each module holds one operator, ``DataFrame -> DataFrame``; ``jobs`` applies the
operators to the tables of a folder. The rest of the library does not import
this subpackage.
"""
