"""Jobs that chain operators, sources and sinks: loads, refreshes, end-to-end runs."""
