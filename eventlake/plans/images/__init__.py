"""Jobs and reports on uploaded images."""
