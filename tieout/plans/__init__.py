"""Jobs that modify the store. Each job commits its output atomically."""
