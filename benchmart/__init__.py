"""benchmart: a Spark-native analytics engine for cryptographic latency benchmarks.

Raw measurement sheets of classical, post-quantum and hybrid algorithms are loaded
into a star schema, flattened, filtered and analysed with DataFrame operations:
rankings with confidence intervals, latency distributions, headline indicators,
security-versus-speed trade-offs and cloud cost estimates.

Every operator is a function ``DataFrame -> DataFrame`` (or a ``Column`` builder),
composable with ``DataFrame.transform``; the jobs in :mod:`benchmart.jobs` wire them to
tables stored as Parquet under one folder.
"""

__version__ = "0.1.0"
