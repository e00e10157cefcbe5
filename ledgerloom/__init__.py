"""ledgerloom: retail-banking analytics on Apache Spark.

Raw customer, transaction and branch landing data is refined through bronze
(raw, stamped), silver (cleaned, deduplicated) and gold (enriched, segmented,
flagged, aggregated) layers.  Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so the
same code runs on a laptop and on a large cluster; batch and Structured
Streaming share the cleaning logic.
"""

from ledgerloom.config import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
