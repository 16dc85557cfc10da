"""Jobs and reports on car telemetry."""
