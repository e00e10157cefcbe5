"""Job plans: operators composed over a raw landing export or a table root.

``plans.batch`` computes every layer straight from a folder of raw landing
datasets, which is how full rebuilds and ad-hoc reports run.
``plans.layers`` runs the incremental bronze/silver/gold refresh over a
storage root with checkpoints.
"""
