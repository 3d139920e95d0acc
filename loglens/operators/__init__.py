"""DataFrame-to-DataFrame operators: parsing, profiling, reports, window
metrics, rankings, series, geography and dashboard messages."""
