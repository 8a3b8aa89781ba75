"""DataFrame transformations.

They follow four rules to handle data skew, because any one student, offering or value, or the
duplicates of a single row, may account for a large share of all rows:

* Rows are aggregated before a window function is applied, so that a window partition is bounded by
  the calendar or a catalogue, not by the number of records.
* Ordering over an unbounded number of rows goes through :func:`ordering.add_running_totals`.
* Raw rows are joined with :func:`joins.join_lookup_table`, which spreads hot keys over all tasks.
* A broadcast hint is only applied to a table whose size was checked, or that has one row per
  column, term or tree leaf. Spark broadcasts any other table once it has measured it to be small.
"""
