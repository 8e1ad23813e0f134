"""Preparing text corpora for training language models: quality rules and a
learned quality filter, removal of repeated text at several grains, secret
scans, tokenisation, packing, language-model scores and vector search.

Every operator takes a DataFrame and has a ``(spark, data_dir)`` function that
applies it to a stored table. Nothing else in the library imports this package.
"""
