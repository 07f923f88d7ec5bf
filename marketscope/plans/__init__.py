"""End-to-end jobs. Each ``run_*`` function reads an input folder, writes to an output folder and returns its store."""
