"""A mental-health research data lake on PySpark.

Statistics, articles, brain scans and forum posts are processed through the landing, trusted and
exploitation zones, then served to dashboards and analyses.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value, so executors do not need this package
# installed. These helpers should import individual names rather than modules, because everything
# they reference is serialised with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
