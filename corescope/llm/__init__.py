"""Operators that prepare large text corpora for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions; ``jobs``
applies them to stored tables. Nothing outside this package imports it."""
