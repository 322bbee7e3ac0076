"""DataFrame operators: cleaning, metrics, sampling, the fare model and reports."""
