"""General DataFrame operators: latest-record selection, existence flags and metrics."""
