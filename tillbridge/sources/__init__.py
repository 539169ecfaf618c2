"""Data sources and sinks: tables, landing files, output folders, the shop API and the live database."""
