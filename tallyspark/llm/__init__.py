"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame -> DataFrame function; ``jobs``
applies them to the tables of a data folder.  Heavy loops run as NumPy and
Arrow kernels inside Spark tasks over bounded chunks of text, so the memory of a
task does not depend on the size of its partition.
"""
