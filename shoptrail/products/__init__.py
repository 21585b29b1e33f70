"""Product catalog, category and product affinity analytics."""
