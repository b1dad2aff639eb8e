"""Preparation of large text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
holds the jobs that run an operator over the tables of a corpus folder.
"""

from transitloom.functions import bitfilter

__all__ = ["bitfilter"]
