"""Statistical models of growth, maturity, weight, age, gear, communities and density.

Spark aggregates the data into sums or histograms whose size does not depend on the number of fish. Only these
aggregates are passed to NumPy, one species per call, with all species processed in parallel.
"""
