"""Storage I/O for files, tables, journals, the catalogue and exports."""
