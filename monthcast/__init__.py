"""monthcast: monthly demand forecasting on Spark DataFrames.

Event tables become clean monthly series; each series is projected from its
latest actual along its seasonal shape and grown by compounding annual
growth. See ``monthcast.operators`` for the generic operators and
``monthcast.plans`` for the forecasting job built from them.
"""

__version__ = "0.1.0"
