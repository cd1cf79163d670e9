"""Reports, the refresh job and runnable jobs over a folder of tables."""
