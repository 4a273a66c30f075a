"""Jobs: compositions of operators over whole source tables."""
