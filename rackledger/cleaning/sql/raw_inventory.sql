SELECT nullif(COLUMNS(*), '') FROM resource_inventory
