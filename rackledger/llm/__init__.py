"""Text corpus preprocessing for language model training. See this package's README.md for the operators."""
