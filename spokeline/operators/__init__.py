"""Table-level building blocks shared by the retail jobs."""
