"""The three stages, the reports on them, and jobs over a folder of tables."""
