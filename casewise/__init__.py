"""casewise: outcome prediction on business-process event logs, built on Spark.

The package reads event logs (flat tables, XES traces, semicolon-separated
exports), profiles them, labels cases by duration or by rules, encodes cases and
their prefixes as sparse feature vectors, splits them reproducibly, trains and
evaluates classifiers, explains predictions and publishes validated prediction
tables.  Every step is a DataFrame transformation, so the work is partitioned
and shuffled by Spark rather than gathered on one machine.

Subpackages:

* ``sources``    readers and writers (event logs, XES, CSV exports, predictions)
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming jobs over landed events
"""

__version__ = "0.1.0"
