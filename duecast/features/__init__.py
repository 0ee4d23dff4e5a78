"""Point-in-time loan and borrower features. Features for a given date never use data from a later date."""
