"""DataFrame-to-DataFrame operators: ranking, moments, models, neighbours, windows, molecules."""
