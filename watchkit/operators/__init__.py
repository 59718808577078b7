"""DataFrame-in, DataFrame-out operators: the building blocks of the jobs."""
