"""Table schemas and readers, CSV files and versioned catalog tables."""
