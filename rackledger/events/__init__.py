"""Analysis of load, service metrics and cost around business events."""
