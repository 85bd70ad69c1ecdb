"""Models for high-cardinality features, with memory use linear rather than quadratic in the design matrix width.

``design`` reduces the rows to a sparse factor with a narrow dense border. ``rank``, ``least_squares`` and ``logistic``
operate on that factor and return the same results as their dense counterparts.
"""
