"""Operators that clean and encode text corpora for language-model training."""
