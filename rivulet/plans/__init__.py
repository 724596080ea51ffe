"""End-to-end jobs: landing files, replaying data to the log, consuming the log."""
