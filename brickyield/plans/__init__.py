"""The steps of the hourly job, from raw feeds to loaded facts."""
