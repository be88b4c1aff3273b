"""Preparing text corpora for language-model training: extraction, filtering,
de-duplication, tokenizing and packing, each as a Spark job over whole tables."""
