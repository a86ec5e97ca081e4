"""partsmith: attack-pattern prerequisites to classified attack-tree parts, on Spark.

The library turns a catalog of attack patterns into atomic prerequisite units
(prerequisite -> sentence -> clause), decides for each unit whether it is a
condition on the adversary or on the target (keywords in the grammatical
subject first, then a multinomial naive Bayes model trained on those keyword
labels), scores the result against hand labels, joins translations from a
translation memory and writes a nested XML parts list.

Every step is a function from DataFrames to DataFrames built from Spark SQL
expressions, joins, aggregates and windows, so the same code runs on a laptop
and on a cluster.  Sub-packages:

- ``functions``: column expressions (text cleaning, keys, tree walks, terms).
- ``operators``: table-level steps (dedupe, explode, lookups, model, reports).
- ``sources``: table, CSV-stage, XML and partitioned-folder readers/writers.
- ``plans``: whole jobs that chain operators, and table-folder entry points.
- ``streaming``: keep the parts list current as catalog loads arrive.
"""

__version__ = "0.1.0"
