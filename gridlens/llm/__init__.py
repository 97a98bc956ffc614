"""Preparing operator notes, manuals and crawled pages as training text for language models.

Each module holds one operator with a DataFrame interface, and one job
``(spark, base_dir) -> DataFrame`` that applies it to a stored table. Nothing
else in the package imports this subpackage.
"""
