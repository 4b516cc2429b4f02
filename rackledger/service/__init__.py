"""SLA rule matching by effective date, and fleet compliance reporting."""
