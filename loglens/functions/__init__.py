"""Column-level helpers: log-line fields, time labels and message JSON."""
