"""Reading tables and log files, saved counts, and writing reports."""
