"""The fleet-leasing application: asset documents, the daily close and portfolio analytics."""
