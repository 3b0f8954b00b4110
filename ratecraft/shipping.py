"""Make this package's functions usable in the session's Python workers.

Operators that run Python on executors pass functions that live in this
package.  ``ship_package`` has those functions travel inside the tasks
themselves, so executors need neither an installed copy nor an archive, on
any storage.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    """Send functions of this package to executors by value."""
    cloudpickle.register_pickle_by_value(sys.modules["ratecraft"])
