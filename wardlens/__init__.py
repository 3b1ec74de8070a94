"""Risk models from clinical event tables, built on PySpark.

``sources`` read an extract, ``operators`` transform it into features, labels and statistics,
``learn`` fits and selects models, ``sinks`` write results, ``streaming`` updates tables
incrementally as files arrive, and ``plans`` composes these into ready-to-run jobs.
"""

__version__ = "0.1.0"
