"""Customer entity resolution across the hotel and gift shop systems, which have no common id."""
