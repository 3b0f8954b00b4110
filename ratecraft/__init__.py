"""ratecraft: loan-data ingestion, feature derivation, tree-model scoring and
monitoring as Spark DataFrame jobs.

Subpackages:

* ``functions``  -- column expressions (lenient numbers, term, ratios, ratings).
* ``sources``    -- CSV, landing-folder, JSON-request and Parquet readers.
* ``sinks``      -- table writes: ensure, overwrite, append, dated snapshots, CSV export.
* ``operators``  -- DataFrame -> DataFrame steps: union, features, scoring, monitoring.
* ``plans``      -- end-to-end jobs chaining the operators.
* ``streaming``  -- Structured Streaming versions of scoring and ingestion.
"""

__version__ = "0.1.0"
