"""Spark sentiment analytics for short posts: lexicon labelling, training, streaming, reporting."""

__version__ = "0.1.0"
