"""orderloom: order analytics on Spark.

Raw orders arrive as daily batch loads, a full-refresh extract and a message
log.  The library deduplicates and validates them under two cleaning
profiles, keeps them in raw (bronze), clean (silver) and aggregated (gold)
layers, reports data quality per run, and answers revenue questions over the
layers.  Everything is expressed as DataFrame / Spark SQL plans so Catalyst
can prune, push down and pick join strategies; batch and streaming jobs share
the same operators.
"""

__version__ = "0.1.0"
