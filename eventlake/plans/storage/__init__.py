"""Jobs and reports on object-store notifications."""
