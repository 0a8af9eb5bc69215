"""Storage I/O for delivered text files, raw tables and stored results."""
