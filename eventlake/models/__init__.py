"""Image models for inference inside Spark tasks, and distributed model fitting."""
