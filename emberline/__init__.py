"""Spark jobs for shop, log, review, place, forum, text and image analytics."""

import sys

from pyspark import cloudpickle

from emberline.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
