"""End-to-end jobs. Each composes operators, writes its outputs to a directory and produces a report."""
