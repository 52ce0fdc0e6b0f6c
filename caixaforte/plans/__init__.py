"""Plans of the warehouse: trusted layer, refined star schema, balances, reports, risk."""
