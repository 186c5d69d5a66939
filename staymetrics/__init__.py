"""staymetrics: customer-lifecycle reporting for a hotel messaging and booking product, on Spark.

The package turns raw exports (companies, bookings, daily channel counters, contracts,
workflow add-on data, support sessions and credit wallets) into published report tables.
Everything is expressed with the DataFrame API so that Catalyst and adaptive execution plan
the work; no report collects data to the driver.
"""

from staymetrics.session import configure_session

__all__ = ["configure_session"]
