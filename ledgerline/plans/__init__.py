"""The credit domain: one module per source table, cross-table features and the matrix."""
