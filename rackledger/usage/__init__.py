"""Fleet usage analysis: utilization, load patterns, and demand versus capacity."""
