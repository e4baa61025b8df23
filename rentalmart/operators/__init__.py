"""DataFrame-to-DataFrame jobs: mart, reports, checks, search and desk requests."""
