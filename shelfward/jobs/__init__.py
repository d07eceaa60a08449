"""Jobs that read inputs, run operators and store the results. Each is safe to rerun."""
