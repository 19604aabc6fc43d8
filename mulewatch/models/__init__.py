"""Models trained and applied by Spark jobs. Only their parameters, whose size is set by config, leave the cluster."""
