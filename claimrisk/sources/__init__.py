"""Input readers and atomic writers for outputs and intermediate results."""
