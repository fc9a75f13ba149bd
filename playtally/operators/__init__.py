"""Reports, implemented as functions that take DataFrames and return a DataFrame.

Conventions shared by all modules:

* A *run* is one loaded dataset. User ids are unique only within a run, so a *player* is keyed by
  run and user id, and every report is computed per run.
* *Age* is ``days_since_install`` as logged. It is never recomputed from dates.
* "Day N retention" means a session at age N *or later*, unless a report says "exact day".
* The log can contain duplicate events. Dashboard totals count all delivered events, including
  duplicates; audits and gameplay reports deduplicate. Each docstring states which applies.
* Strings are compared exactly, and division by zero returns null.
"""
