"""Named queries over a table folder and the jobs that write tables."""
