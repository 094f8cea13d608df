"""Data sources and sinks: batch files, table directories, the warehouse and exports."""
