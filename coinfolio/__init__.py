"""coinfolio: trading-ledger analytics as composable Spark DataFrame operators.

The library reads three tables -- members, daily asset prices and the trade
ledger -- and computes data profiles, price statistics, net and running
holdings, portfolio valuations, regional shares and rankings, and the fees and
returns of buy-and-hold, buy-only and active trading strategies.

Layout:

* ``coinfolio.sources``   -- declared schemas, strict readers and table sinks
* ``coinfolio.functions`` -- column expressions: exact money arithmetic, sides,
  calendar helpers and size-checked broadcast joins
* ``coinfolio.operators`` -- reusable DataFrame -> DataFrame operators
* ``coinfolio.plans``     -- the named report queries, each a function of
  ``(spark, data_dir)``, plus the jobs that write report tables
* ``coinfolio.streaming`` -- incremental jobs over an arriving trade feed
"""

__version__ = "0.1.0"
