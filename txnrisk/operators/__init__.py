"""DataFrame operators: cleaning, ranking kernels, features, splits, detectors, metrics."""
