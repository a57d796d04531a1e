"""Read and update the metadata catalog."""
