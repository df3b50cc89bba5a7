"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a job of
``(spark, base_dir)`` that applies it to a table of the corpus.
"""
