"""margelle: promotion pricing and sales-by-rep reporting as Spark DataFrame jobs.

The library turns raw catalog and order exports into a promotion price list,
its audit reports, and revenue and margin reports per sales representative.
Every job is a composition of DataFrame operations so that Spark plans,
partitions and distributes the work.
"""

__version__ = "0.1.0"
