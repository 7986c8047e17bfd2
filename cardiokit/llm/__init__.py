"""Operators that prepare text and vectors for language-model training.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to a folder of tables, and ``corpus_pipeline`` at
the top of the repository chains five of them into one corpus build.
"""
