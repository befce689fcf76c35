"""Reading and storing data: input tables, landed CSV files, versioned tables and scratch space."""
