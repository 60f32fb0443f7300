"""Corpus operators: cleaning, deduplicating, checking and packing text for model training.

Every operator takes DataFrames and returns DataFrames. `jobs` applies them to
a folder of corpus tables; `corpus_pipeline.py` at the repository top chains
five of them.
"""
