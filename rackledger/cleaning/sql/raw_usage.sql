SELECT nullif(COLUMNS(*), '') FROM resource_usage
