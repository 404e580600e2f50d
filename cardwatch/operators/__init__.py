"""DataFrame-in, DataFrame-out operators of the fraud analytics jobs."""
