"""Fleet cost reporting, attribution and variance analysis."""
