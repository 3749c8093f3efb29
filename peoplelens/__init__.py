"""peoplelens: workforce analytics as Spark DataFrame operators.

The library joins HR, applicant-tracker, identity-crosswalk and HR-case
records across their different keys, audits identity matches, publishes the
departmental turnover, pay, engagement, overtime, hiring and promotion
reports, trains and explains a boosted-tree attrition model with MLlib,
flags unusual departments and builds the audience-specific report tables.

Operators are plain functions ``DataFrame -> DataFrame`` that return lazy
plans; the jobs in :mod:`peoplelens.plans` chain them and write results.
"""

__version__ = "0.1.0"
