"""civicflow: Spark jobs that integrate public incident records with agency,
city, census and unemployment data.

The library stages raw deliveries, conforms them into one fact table and four
dimensions, checks their quality, and answers frequency, ranking, join and
roll-up questions.  Every operator takes and returns DataFrames; nothing
collects table data to the driver.
"""

__version__ = "0.1.0"
