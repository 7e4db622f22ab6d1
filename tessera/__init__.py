"""tessera: everyday business data jobs as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- reading raw exports and stored tables, writing reports.
* ``functions`` -- column-level standardisers (dates, money, phones, names, HTML fields).
* ``operators`` -- reusable multi-row operators (keep-first de-duplication, global ranking,
  connected components, one-to-one matching in a fixed order, similarity candidates).
* ``plans``     -- the business jobs: cleaning, listings, sales, invoices, reconciliation,
  register verification, venue costing, quoting and the cross-source overview.
* ``streaming`` -- incremental versions of jobs over unbounded inputs.
"""

__version__ = "0.1.0"
