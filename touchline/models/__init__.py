"""Models trained on the cluster to estimate values missing from the event feed and dimension tables."""
