"""Stock counts from the seller platforms, stored in a table with database-style constraints."""
