"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator over a ``documents`` table (doc_id, text, ...);
``corpus_pipeline.py`` at the top of the repository chains several of them.
"""
