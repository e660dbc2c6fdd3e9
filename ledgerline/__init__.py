"""Spark jobs for a bank's general ledger.

The package turns detail-layer extracts (postings, balances, accounts, currencies,
exchange rates and the chart of ledger accounts) into daily turnover and balance
marts, the monthly trial balance (Form 101) and a set of data-quality and analytic
reports.  Every job is a DataFrame plan over a whole date range; nothing is looped
day by day on the driver.

Layout:

* ``functions`` - column expressions: dates, money types, ledger codes.
* ``sources``   - reading the detail tables, raw CSV deliveries, CSV and JDBC IO.
* ``operators`` - DataFrame -> DataFrame transformations (marts, checks, reports).
* ``plans``     - jobs that validate, write marts atomically and audit each step.
* ``streaming`` - Structured Streaming versions of the posting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
