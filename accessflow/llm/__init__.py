"""Preparing text corpora for language-model training: deduplication, language
identification, tokenization, scoring, archives and benchmark decontamination."""
