"""Outputs: the versioned partitioned table and JDBC targets."""
