"""Read and write tables, CSV files and JSON documents on any Hadoop file system."""
