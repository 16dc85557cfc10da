"""Image classification: upload events, fetching, scoring, labels and captions."""
