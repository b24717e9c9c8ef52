"""ledgerwatch: fraud and anti-money-laundering analytics on Spark DataFrames.

Payments are cleaned, enriched with features, screened by AML rules, models and
payment-graph analysis, fused into ranked alerts and summarised in merchant,
compliance, business and model-monitoring reports. Every operator is a plain
function over DataFrames; jobs that read a folder of tables live in
``ledgerwatch.plans.jobs`` and streaming jobs in ``ledgerwatch.streaming``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
