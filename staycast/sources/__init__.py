"""I/O for CSV exports, versioned tables and the shared scratch folder."""
