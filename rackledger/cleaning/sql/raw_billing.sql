SELECT nullif(COLUMNS(*), '') FROM cloud_billing
