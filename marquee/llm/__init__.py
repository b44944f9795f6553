"""Preparation of text corpora for language-model training: tokenization,
quality, language and toxicity scoring, deduplication of lines, documents and
vectors, source mixing, chat formatting and exact vector search."""
