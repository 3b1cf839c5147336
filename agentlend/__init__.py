"""Credit pre-approval analytics for a lender's field agents, as Spark DataFrame operators.

Subpackages:

* ``functions`` - Column builders (periods, vintage, amounts, pricing);
* ``operators`` - DataFrame to DataFrame steps (roster, features, rules, bureau, offers);
* ``plans`` - the three stages and the reports built on them, plus jobs over a folder of tables;
* ``sources`` - tables, files, JDBC, versioned tables and output locations;
* ``streaming`` - Structured Streaming versions of the feed-driven jobs.
"""
