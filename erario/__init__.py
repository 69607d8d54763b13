"""erario: public-expenditure ledger analytics on Spark.

The package reads yearly expenditure filings (ZIP archives or locale CSV
files), consolidates them into one typed ledger, classifies every budget
account so totals are never counted twice, and computes reporting coverage,
paid-versus-committed execution rates, rankings, per-capita spending, peer
comparisons and subfunction breakdowns as lazy DataFrame operators.
"""

__version__ = "0.1.0"
