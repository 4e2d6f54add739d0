"""Jobs and end-to-end plans: landing, loading, rebuilding and the named queries."""
