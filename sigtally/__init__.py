"""sigtally: Spark jobs for GTPv2 (S11) signalling records.

The package turns ``key=value`` probe logs and protobuf topic records into
typed, validated DataFrames, totals message size per two-octet source prefix
over tumbling event-time or arrival-time windows with an exact late-row rule,
and writes results to idempotent sinks. The same DataFrame operators serve
batch tables and Structured Streaming.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs of this package are shipped by value, so executors do not need
# the package installed to run them.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema"]
