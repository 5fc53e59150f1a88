"""DataFrame -> DataFrame operators: staging, marts, reports, checks and preparation steps."""
