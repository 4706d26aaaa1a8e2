"""Business and operational reports computed from the raw tables."""
