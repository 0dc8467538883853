"""Operators that clean, deduplicate, score, mix and encode text corpora for model training."""
