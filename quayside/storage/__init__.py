"""Storage for job output: scratch space, versioned tables and catalog layers."""
