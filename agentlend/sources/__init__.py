"""Input tables, file and database I/O, versioned tables and output locations."""
