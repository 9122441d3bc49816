"""Reusable distributed operators.

* ``scan.ordered_scan``: running sums, segment totals, row numbers, ``lag``
  and ``lead`` over a total order, range-partitioned so that neither a whole
  table nor a hot segment ends up in one task.
* ``ranking.rank_values`` / ``number_rows`` / ``ntile``: SQL ranking
  functions on top of the scan; ties collapse to distinct values first.
* ``topk.top_k`` / ``top_k_per_group`` / ``latest_per_group``: limits and
  latest rows that combine per task before the shuffle.
* ``subtotals.grouping_sets`` (with ``rollup_sets`` / ``cube_sets``):
  pre-aggregated grouping sets with a grand total even for empty input.
* ``reshape.pivot`` / ``unpivot``: single-pass pivots over listed values.
* ``approx``: sketch-based percent rank, tiles and distinct counts.
"""
