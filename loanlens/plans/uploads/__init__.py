"""Read and inspect the CSV files uploaded by branches."""
