"""Plans that compose the operators: the ledger, the load jobs and the SQL catalog."""
