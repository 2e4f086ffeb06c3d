"""DataFrame-in, DataFrame-out operators over call records."""
