"""Sales analysis over the star schema and the staging log."""
