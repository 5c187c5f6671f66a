"""reelhouse: a Spark-native movie catalogue and rating warehouse.

Raw catalogue and rating exports are landed unchanged in a bronze layer,
validated, typed and keyed in a silver layer, and published as a gold star
schema (dimensions, rating summaries and bridge tables unnested from list
text).  Every step is a DataFrame plan, so Catalyst prunes columns, pushes
filters into the Parquet scans and runs aggregations map-side before any
shuffle.

Sub-packages:

* ``functions``  - ``Column -> Column`` rules (cell cleansing, epoch times,
  list text parsing, scalar repair).
* ``operators``  - reusable DataFrame operators (gap-free ordered keys, key
  and width checks, per-group top-k, sketches, graph and similarity jobs).
* ``sources``    - declared schemas, readers and writers of raw exports and
  tables, and safe table replacement.
* ``plans``      - the warehouse itself: bronze, silver and gold layers,
  analytics, data-quality reports and whole-warehouse refresh.
* ``streaming``  - Structured Streaming jobs over the rating change feed.
"""

__version__ = "0.1.0"
