"""Text corpus preparation for language-model training. Nothing else in matchcast depends on it."""
