"""Preparation of text corpora for training language models: duplicate and
personal-data removal, language and toxicity scoring, benchmark
decontamination, source mixing and web archives.

Operators take DataFrames with a ``doc_id`` and a ``text`` column (other
columns are ignored) and are combined by ``corpus_pipeline`` at the top of the
repository.
"""
