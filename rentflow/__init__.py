"""rentflow: Spark jobs for a film-rental chain.

Reports, catalog views, stock and billing functions, integrity checks, request
admission, change capture and Structured Streaming jobs, all expressed as
DataFrame plans over the chain's tables.
"""

__version__ = "0.1.0"
