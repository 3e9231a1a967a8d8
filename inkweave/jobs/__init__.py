"""End-to-end jobs. Each takes input and output paths, commits its tables and returns the main one.

Every public function here is also a subcommand of `python -m inkweave`. Outputs are `TableStore`
directories, so a job can safely be rerun with the same output path.
"""
