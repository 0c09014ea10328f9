"""Brand affinity: PySpark jobs that turn shopping activity into ranked brand lists per shopper.

Sub-packages:

- ``sources``: declared input schemas, table readers, columnar sinks, sparse text and model files.
- ``functions``: column expressions (rounding rules, fused score, sparse feature text, the
  formula-defined reference factorization machine).
- ``operators``: DataFrame -> DataFrame building blocks (recall, brand dimension, category
  profiles, labels and splits, examples, reranking, event rollups, models).
- ``plans``: end-to-end jobs that read a folder of tables and return or publish results.
- ``streaming``: Structured Streaming versions of event ingestion and the event rollups.
"""

__version__ = "0.1.0"
