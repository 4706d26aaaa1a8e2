"""Jobs that maintain stored tables between full rebuilds."""
