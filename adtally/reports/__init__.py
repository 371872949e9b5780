"""Reports on the campaign master."""
