"""Weather-station analytics on Spark.

Loads temperature and precipitation readings, a station register and region
membership lists; computes yearly extremes, monthly counts and means, station
screens and regional precipitation; forecasts a day's temperature curve at any
place with Gaussian kernel regression, decision trees and random forests; and
ingests landed text lines into typed tables. Every job is a composition of
DataFrame operators, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
