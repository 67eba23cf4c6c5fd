"""grainlens: commodity market analytics on Spark.

Cleans wholesale price, weather, production and public-stock feeds into
market x date panels, builds lagged and rolling features, forecasts prices,
flags price spikes, attributes forecasts to features and allocates a limited
grain reserve among states. Every operator is a ``DataFrame -> DataFrame``
function so that Catalyst plans whole jobs at once.
"""

__version__ = "0.1.0"
