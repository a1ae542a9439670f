"""DataFrame operators: ranking, evaluation metrics, profiling and pipeline stages."""
