"""sparkfeeds: distributed, declarative loads and analytics for demand-planning feeds.

Messy CSV exports (products, countries, unit conversions, remapping rules, a SKU
master, open orders and forecasts) become typed tables through one scan and one
projection per feed, published atomically. On top of the loaded feeds the ``plans``
package answers demand-planning questions with DataFrame jobs, and ``streaming`` keeps
results current as export files arrive.
"""

__version__ = "0.1.0"
