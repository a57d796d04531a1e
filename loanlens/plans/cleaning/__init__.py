"""Transform raw extracts into cleaned tables and audit the resulting changes."""
