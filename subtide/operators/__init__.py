"""DataFrame transformations for cleaning, auditing and analysis.

Terminology:

* MRR and ARR are monthly and annual recurring revenue; ARR is always twelve times MRR.
* A subscription is *open* while it has no end date. *Current* MRR is the MRR of open subscriptions,
  including trials and accounts flagged as churned.
* ``churn_pct`` is the percentage of non-null churn flags that are set.
* CSAT is a ticket's satisfaction score, from 1 to 5.

Several metrics have two variants. The *analysis* variant is for display: it rounds values and
treats a null category as its own group. The *report* variant is for export: it keeps full
precision, excludes null categories and returns 0 for empty sums.
"""
