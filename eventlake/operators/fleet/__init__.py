"""Car telemetry: decoding, weather, drivers, fuel efficiency, alarms and per-car histories."""
