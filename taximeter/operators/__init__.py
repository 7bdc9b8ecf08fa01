"""DataFrame-to-DataFrame transforms; they chain with ``DataFrame.transform``."""
