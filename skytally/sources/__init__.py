"""Table layout, readers, writers and CSV reports."""
