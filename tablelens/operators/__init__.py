"""DataFrame -> DataFrame building blocks, parameterised by column names.

``cleaning``     fill from related rows, candidate pairs, recoding, value
                 counts, duplicate numbering, keeping one row per group.
``cohorts``      membership lists, cohort splits, shares of a total,
                 weighted means, completion rates, category shares.
``correlation``  Pearson, Spearman and Kendall tau-b over column pairs,
                 matrix layout, strong-pair filters.
``encoding``     sorted-order and first-appearance integer codes.
``panel``        running totals and peaks over (entity, time) panels.
``profiling``    missing-value and type profiles, exact and sketch
                 quantiles, box-plot figures, least-squares fits, histograms.
``ranking``      positions and prefix sums without single-task windows.
``sizing``       broadcasting a join side only after counting it.
``skyline``      rows that no other beats in several columns at once.
``table``        column updates that keep types, transforms by type.
"""
