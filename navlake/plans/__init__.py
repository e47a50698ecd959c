"""Named queries: reports and analytics composed from the operators."""
