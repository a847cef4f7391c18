"""Entry points that modify a warehouse. Every job is safe to rerun after an interruption."""
