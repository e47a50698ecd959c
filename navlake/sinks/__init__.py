"""Writers for the NAV table and the error topic."""
