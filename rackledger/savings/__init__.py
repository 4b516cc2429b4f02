"""Identify cost savings opportunities and apparently idle capacity that must be retained."""
