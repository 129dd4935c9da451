"""DataFrame-to-DataFrame transformations, one module per area of the workload."""
