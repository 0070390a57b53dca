"""I/O for tables, file formats and the shared working directory."""
