"""Corpus preparation for language-model training, built on Spark DataFrames."""
