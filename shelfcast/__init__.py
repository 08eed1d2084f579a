"""shelfcast: retail demand forecasting and inventory risk on Apache Spark.

Packages:

* ``functions`` - column expressions (parsing, calendar, guarded arithmetic);
* ``sources`` - declared extract schemas, readers and output writers;
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, demand
  panel, forecasts, forest, risk, sales analytics, data quality);
* ``plans`` - jobs over a folder of extracts, each returning a DataFrame;
* ``streaming`` - incremental and streaming refresh of sales tables.
"""

__version__ = "0.1.0"
