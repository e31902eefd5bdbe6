"""Corpus preparation for language-model training: filtering, language and
quality scoring, archive reading, tokenisation, packing, near-duplicate removal
and vector search, each as a function from DataFrames to DataFrames."""
