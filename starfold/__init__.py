"""starfold: turn raw retail feeds into a checked star schema and business reports on Spark.

The package is organised by role:

* ``starfold.sources``   raw feed readers and connectors (tables, JDBC, documents, REST, CSV, JSON) and sinks
* ``starfold.functions`` column rules: ``Column -> Column`` expressions used by the cleaners
* ``starfold.operators`` DataFrame operators: the six cleaners, size-checked joins, distributed ranks,
                         global sequence gaps, connected components, integrity checks
* ``starfold.plans``     reports and jobs built from the operators, returning DataFrames
* ``starfold.streaming`` Structured Streaming versions of the loads and running reports
* ``starfold.jobs``      one function per job taking ``(spark, feeds_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
