"""ivrlake: Spark jobs for IVR (automated phone menu) call-log analytics and for
loading and auditing relational staging tables.

Call logs arrive as three tables (calls, menu modules, module steps). The
library flattens them into one detail table, derives per-call features
(entry-line group, customer identifiers, outage and lookup flags, repeat
callers), builds call summaries and daily reports, and keeps them current as
new batches arrive. A second part loads school staging tables into typed,
keyed tables and audits their declared rules (keys, uniqueness, not-null,
references) as distributed jobs.

Every operator is a function from DataFrames to a DataFrame built from Spark's
native column expressions, so Catalyst prunes, pushes down and plans them.
"""

__version__ = "0.1.0"
