"""Sources: JSON file folders, stored tables and the partitioned message log."""
