"""End-to-end jobs that read input paths and write tables to an output folder. All can be stopped and restarted."""
