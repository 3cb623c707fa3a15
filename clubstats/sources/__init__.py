"""Reading input tables and import files, and writing result tables."""
