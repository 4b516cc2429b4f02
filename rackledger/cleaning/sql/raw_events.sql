SELECT nullif(COLUMNS(*), '') FROM business_events
