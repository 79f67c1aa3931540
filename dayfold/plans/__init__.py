"""Multi-step jobs that read from a staging area or warehouse and update stored tables."""
