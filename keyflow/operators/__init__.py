"""Generic DataFrame operators: none is tied to clicks or regions; columns are arguments."""

from keyflow.operators.asof import asof_join
from keyflow.operators.changelog import distinct_records, latest_per_key, validity_intervals
from keyflow.operators.running import running_total
from keyflow.operators.skew import SplitPolicy, hot_key_ranges

__all__ = ["SplitPolicy", "asof_join", "distinct_records", "hot_key_ranges", "latest_per_key",
           "running_total", "validity_intervals"]
