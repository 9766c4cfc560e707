"""The manifest of published files, and the jobs that discover and download them."""
