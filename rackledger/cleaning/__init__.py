"""Build the cleaned layer from raw text. Derived ids are added as new columns and never overwrite source columns."""
