"""Business jobs, one module per domain. Each exposes DataFrame-level operators and
``run_<query>(spark, root)`` functions that read the stored tables under ``root``."""
