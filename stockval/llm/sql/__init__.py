"""DuckDB SQL reference implementations of four jobs with their default options.

The queries use brute-force all-pairs comparison, so they are easy to verify but do not scale. Tests
check job output against them; the jobs themselves never use them.
"""

from importlib import resources

_FILES = resources.files(__name__)
REPEATED_PASSAGES = (_FILES / "repeated_passages.sql").read_text()
BENCHMARK_OVERLAP = (_FILES / "benchmark_overlap.sql").read_text()
JACCARD_GROUPS = (_FILES / "jaccard_groups.sql").read_text()
