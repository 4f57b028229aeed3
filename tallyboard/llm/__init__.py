"""Preparation of text corpora for training language models: cleaning, deduplication,
decontamination, scoring, tokenisation and vector search, each as a Spark job over whole tables."""
