"""messis: demand analytics and forecasting on Spark DataFrames.

Every operator takes and returns DataFrames and works on many series at once:
sales are enriched with monthly economic and regional indicators, products and
branches are profiled and clustered, series are tested for seasonality and
autocorrelation, leading indicators are found, and forecasts are produced and
scored.

Subpackages:

* ``sources``   -- readers and writers: invoice lines, indicator files, paged
  credit responses, production sheets, crop prices, places.
* ``functions`` -- column expressions (dates, locale numbers, keyword tags) and
  the small numerical kernels run inside grouped Arrow functions.
* ``operators`` -- aggregations, windows, correlation, tests, time-series
  analysis, clustering and forecasting operators.
* ``plans``     -- the named queries and end-to-end jobs built from them.
* ``streaming`` -- incremental monthly totals over an invoice stream.
"""

__version__ = "0.1.0"
